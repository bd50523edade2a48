"""Jobs over the change stream of the metric history table.

Each public function takes a session and the folder holding
``change_records`` (the broker records of the change topic) and returns a
DataFrame.  Jobs that maintain the current-state table write it, its
checkpoint and its catalog entry under a fresh folder of the shared
checkpoint location and return the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import changes as C
from millwright.operators import states as ST
from millwright.schemas import METRIC_COLUMNS, PARTITION_COLUMN
from millwright.session import scratch_dir, unique_name
from millwright.sources import current_state as CS
from millwright.sources.changes import change_source as _change_source
from millwright.sources.changes import infer_seed_schema as _infer_seed_schema
from millwright.sources.changes import leaf_fields, offsets_from, seed_message
from millwright.sources.tables import read_table, table_path
from millwright.streaming.cdc import CdcConfig, after_image_stream, run_to_completion, start_cdc_job
from millwright.streaming.derived import Derive, keep_derived, read_derived

CATALOG_DATABASE = "factory_metrics"
DAY_MS = 86_400_000


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_records")


def _landing(data_dir: str) -> str:
    return table_path(data_dir, "change_records")


# ------------------------------------------------------------ reading records


def change_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every record from the earliest offset into a Parquet folder and
    return what arrived."""
    out = scratch_dir(spark, "change-source")
    stream = _change_source(spark, landing_path=_landing(data_dir), starting_offsets="earliest")
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{out}/records")


def infer_seed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaf fields under ``payload`` of the schema inferred from the
    first insert message."""
    sample = seed_message(_records(spark, data_dir))
    rows = []
    if sample is not None:
        schema = _infer_seed_schema(spark, sample)
        rows = [(p, t) for p, t in leaf_fields(schema) if p.startswith("payload.")]
    return spark.createDataFrame(rows, "path string, data_type string")


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's operation, time stamp, keys and two after fields."""
    return C.parse_envelope(_records(spark, data_dir))


def after_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's after image as 13 metric columns, with its position."""
    return C.after_image(_records(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest after-image row per record key."""
    return C.latest_per_key(C.after_image(_records(spark, data_dir)).select(*METRIC_COLUMNS))


def change_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that give no current-state row, with the reason."""
    return C.change_record_quarantine(_records(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once, byte for byte."""
    return C.duplicate_deliveries(_records(spark, data_dir))


def late_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrive after a newer row of the same key."""
    return C.late_change_records(_records(spark, data_dir))


def production_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in theoretical production between successive snapshots of each key."""
    return C.production_trend(C.after_image(_records(spark, data_dir)))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct keys per game identifier."""
    return C.approx_key_cardinality(C.after_image(_records(spark, data_dir)))


# ------------------------------------------------------ current-state table


def apply_batches(spark: SparkSession, rows: DataFrame, batch_column: str, path: str, order: str) -> list:
    """Upsert ``rows`` batch by batch, in ascending ``batch_column`` order,
    as a micro-batch engine would.  Only the list of batch values (one per
    batch) comes to the driver; each batch is read by a filter on
    ``batch_column``, which prunes to its partition when ``rows`` is a table
    partitioned by it (see :func:`stage_day_batches`)."""
    batches = [r[0] for r in rows.select(batch_column).distinct().orderBy(batch_column).collect()]
    for number, value in enumerate(batches):
        CS.upsert_table(spark, rows.filter(F.col(batch_column) == value).drop(batch_column), path, order, number, resumed=False)
    return batches


def day_batches(records: DataFrame) -> DataFrame:
    """After images tagged with the UTC day of their broker timestamp."""
    rows = C.after_image(records, keep=("timestamp",))
    return rows.withColumn("batch_day", F.floor(F.unix_millis("timestamp") / F.lit(DAY_MS))).drop("timestamp")


def stage_day_batches(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Parse the records once and store their after images partitioned by
    UTC day, so each day's batch is read from its own folder.  A day has one file, or a few if it is large."""
    day_batches(records).hint("rebalance", "batch_day").write.partitionBy("batch_day").parquet(path)
    return spark.read.parquet(path)


def upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the after images day by day (UTC) to an empty table, the newest
    event time winning, and return the final table."""
    root = scratch_dir(spark, "upsert")
    batches = stage_day_batches(spark, _records(spark, data_dir), f"{root}/batches")
    apply_batches(spark, batches, "batch_day", f"{root}/table", "event_time")
    return CS.read_partitioned(spark, f"{root}/table")


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest row per key in one folder per game identifier and
    read it back with identifiers still text."""
    path = f"{scratch_dir(spark, 'partitioned')}/table"
    CS.write_partitioned(latest_per_key(spark, data_dir), path)
    return CS.read_partitioned(spark, path)


def _config(spark: SparkSession, data_dir: str, **options) -> CdcConfig:
    """The change-stream job over the landed records, into a new table of its own."""
    root = scratch_dir(spark, "cdc")
    return CdcConfig(
        checkpoint=f"{root}/checkpoint",
        table_path=f"{root}/table",
        database=CATALOG_DATABASE,
        table=unique_name("current_state"),
        landing_path=_landing(data_dir),
        **{"starting_offsets": "earliest"} | options,
    )


def run_current_state(spark: SparkSession, data_dir: str, **options) -> str:
    """Run the change-stream job over every record landed so far and return
    the catalog name of the table it maintains."""
    config = _config(spark, data_dir, **options)
    run_to_completion(spark, config)
    return f"{config.database}.{config.table}"


def cdc_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogued current-state table after the change-stream job has consumed every record."""
    return CS.read_current_state(spark, run_current_state(spark, data_dir))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogued current-state table after the upserting stream, with the default trigger, has consumed every record."""
    config = _config(spark, data_dir)
    query = start_cdc_job(spark, config)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return CS.read_current_state(spark, f"{config.database}.{config.table}")


# The replay's default start.
REPLAY_START = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def cdc_replay(spark: SparkSession, data_dir: str, start: dt.datetime = REPLAY_START) -> DataFrame:
    """The current state rebuilt from the records at and behind each partition's first offset since ``start``,
    read with the schema of a sample message.  It repairs a table that missed part of the stream."""
    records = _records(spark, data_dir)
    sample = seed_message(records)
    table = run_current_state(spark, data_dir, starting_offsets=offsets_from(records, start), sample_message=sample)
    return CS.read_current_state(spark, table)


def _derived(spark: SparkSession, data_dir: str, derive: Derive, name: str) -> DataFrame:
    """The table that ``derive`` gives after the whole change stream has been consumed."""
    path = scratch_dir(spark, name.replace(" ", "-"))
    rows = after_image_stream(_change_source(spark, landing_path=_landing(data_dir), starting_offsets="earliest"))
    keep_derived(rows, derive, path, name, {"availableNow": True}).awaitTermination()
    return read_derived(spark, path)


def state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of each record key with the period in which it held."""
    return _derived(spark, data_dir, ST.state_periods, "state periods")


def stream_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each record key's consumption capacity exceeded its production capacity, and by how much."""
    return _derived(spark, data_dir, ST.shortages, "shortages")


def sync_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partition, read through the catalog by table name."""
    table = run_current_state(spark, data_dir)
    return spark.table(table).groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def cdc_current_state_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change stream upserted in UTC-day micro-batches with the newest
    batch winning over stored rows, then catalogued."""
    root = scratch_dir(spark, "cdc-arrival")
    batches = stage_day_batches(spark, _records(spark, data_dir), f"{root}/batches")
    apply_batches(spark, batches, "batch_day", f"{root}/table", "arrival")
    table = CS.sync_catalog(spark, CATALOG_DATABASE, unique_name("current_state_arrival"), f"{root}/table")
    return CS.read_current_state(spark, table)


def current_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, planets, products, capacity and freshness per game identifier of the current state."""
    return CS.current_state_summary(cdc_current_state(spark, data_dir))


def largest_game(rows: DataFrame) -> str | None:
    """The game identifier holding the most keys (ties: the smallest text):
    a single value brought to the driver."""
    top = rows.groupBy(PARTITION_COLUMN).count().orderBy(F.desc("count"), F.asc_nulls_last(PARTITION_COLUMN)).first()
    return None if top is None else top[PARTITION_COLUMN]


def current_state_for_game(spark: SparkSession, data_dir: str, game: str | None = None) -> DataFrame:
    """One game's rows of the catalogued table, read by name with the scan
    pruned to that game's partition.  Without ``game``, the game with the
    most keys is shown."""
    table = run_current_state(spark, data_dir)
    if game is None:
        game = largest_game(spark.table(table))
    return CS.current_state_for_game(spark, table, game)
