"""The append-only metric history table and its loader.

The history has no key: repeats are kept.  Snapshot elements carry no event
time, so the loader stamps one (the load time, or the version's upload time
when versions are loaded in bulk), truncated to the whole second, in epoch
milliseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.operators.contract import split_valid
from millwright.operators.snapshots import distinct_versions, elements, parse_body
from millwright.schemas import METRIC_COLUMNS, METRIC_SCHEMA, SNAPSHOT_COLUMNS
from millwright.session import stored
from millwright.sources.current_state import path_exists


def epoch_second_millis(ts: Column) -> Column:
    """A timestamp truncated to the whole second, in epoch milliseconds."""
    return F.unix_seconds(ts) * F.lit(1000)


def stamp_event_time(rows: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Give every row ``event_time`` = ``now`` (default: the load time)
    truncated to the second, as the table's default does."""
    if now is None:
        stamp = epoch_second_millis(F.current_timestamp())
    else:
        stamp = F.lit(int(now.timestamp()) * 1000)
    return rows.withColumn("event_time", stamp.cast("long")).select(*METRIC_COLUMNS)


def append_history(rows: DataFrame, path: str, now: dt.datetime | None = None) -> None:
    """Append metric rows to the history at ``path``, stamping their event
    time.  There is no key and no deduplication."""
    stamp_event_time(rows, now).write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("version_id", T.StringType()), T.StructField("position", T.IntegerType())]
        + METRIC_SCHEMA.fields
    )
    return spark.read.schema(schema).parquet(path)


def version_rows(versions: DataFrame) -> DataFrame:
    """History rows of snapshot versions: one per element of each servable
    version, with version id, position and ``event_time`` = the version's
    upload time truncated to the second."""
    stamped = versions.withColumn("__event_time", epoch_second_millis(F.col("uploaded_at")))
    rows = elements(stamped, keep=("version_id", "__event_time"))
    return rows.select(
        "version_id", "position", *SNAPSHOT_COLUMNS[:11], F.col("__event_time").alias("event_time"), SNAPSHOT_COLUMNS[11]
    )


def unservable_versions(versions: DataFrame) -> DataFrame:
    """Versions whose body is not a valid JSON array, for the load report."""
    return versions.filter(parse_body(F.col("body")).isNull()).select(
        "object_key", "version_id", "uploaded_at", "size_bytes", F.lit("not a JSON array").alias("problem")
    )


def _without_loaded(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """The rows of versions that the table at ``path`` doesn't hold yet."""
    if not path_exists(spark, path):
        return rows
    loaded = spark.read.schema("version_id string").parquet(path).distinct()
    return rows.join(loaded, "version_id", "left_anti").select(*rows.columns)


def load_versions(spark: SparkSession, docs: DataFrame, history_path: str, quarantine_path: str, report_path: str) -> dict:
    """Load snapshot versions into the history.

    Each version id is loaded once: versions listed twice count once, and
    each output skips the versions it already holds, so a re-run adds
    nothing.  The history is written last: a version in it is complete, also
    after a run that stopped between the writes.
    Valid elements are appended to the history, rejected ones go to the
    quarantine with their reasons, and bodies that are not JSON arrays are
    listed in the report.
    """
    versions = _without_loaded(spark, distinct_versions(docs), history_path)
    valid, rejected = split_valid(stored(version_rows(versions), "elements"))
    _without_loaded(spark, rejected, quarantine_path).write.mode("append").parquet(quarantine_path)
    _without_loaded(spark, unservable_versions(versions), report_path).write.mode("append").parquet(report_path)
    valid.select("version_id", "position", *METRIC_COLUMNS).write.mode("append").parquet(history_path)
    return {"history": history_path, "quarantine": quarantine_path, "report": report_path}
