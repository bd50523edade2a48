"""Jobs over published snapshot documents and the metric history.

Each public function takes a session and the folder holding
``snapshot_docs`` (the versions of published snapshot objects) or the
factory tables, and returns a DataFrame.  Jobs that write tables do so under
a fresh folder of the shared checkpoint location and return what they read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.segments import previous_value
from millwright.operators import changes as C
from millwright.operators import snapshots as S
from millwright.operators.cadence import snapshot_cadence as _cadence
from millwright.operators.contract import check_contract as _check_contract
from millwright.operators.delivery import audit_delivery
from millwright.plans.factory import FactoryModel
from millwright.schemas import ENVELOPE_SCHEMA, METRIC_COLUMNS
from millwright.session import scratch_dir, stored, unique_name
from millwright.sources import current_state as CS
from millwright.sources import history as H
from millwright.sources import snapshots as SP
from millwright.sources.tables import read_table

CATALOG_DATABASE = "factory_metrics"
PUBLISHED_COLUMNS = ["game_id", "planet_id", "item_id"] + [c for c in METRIC_COLUMNS if c != "event_time"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_docs")


def _servable_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.elements(S.distinct_versions(_docs(spark, data_dir)))


# ------------------------------------------------------------- serving


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served snapshot of every object, unfiltered."""
    return SP.read_snapshot(_docs(spark, data_dir))


def snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, current version and servability per published object."""
    return S.snapshot_versions(_docs(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys added, removed or changed between each object's last two versions."""
    return S.snapshot_diff(_docs(spark, data_dir))


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-rule check of every element of every servable version."""
    return _check_contract(_servable_elements(spark, data_dir))


def record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each element's record key rebuilt from its parts and compared with the stored one."""
    return S.check_record_keys(_servable_elements(spark, data_dir))


# ------------------------------------------------------------- history


def append_history(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Append the served snapshot rows to an empty history, stamped with the
    load time, and return the history."""
    path = f"{scratch_dir(spark, 'history')}/history"
    rows = SP.read_snapshot(_docs(spark, data_dir))
    H.append_history(rows, path, now or dt.datetime.now(dt.timezone.utc))
    return spark.read.schema(H.METRIC_SCHEMA).parquet(path).select(*METRIC_COLUMNS)


def load_history(spark: SparkSession, data_dir: str) -> str:
    """Load every published version into a new history; returns its folder
    (beside it: ``quarantine`` and ``report``)."""
    root = scratch_dir(spark, "history-load")
    H.load_versions(spark, _docs(spark, data_dir), f"{root}/history", f"{root}/quarantine", f"{root}/report")
    return root


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after loading every published version once."""
    root = load_history(spark, data_dir)
    return H.read_history(spark, f"{root}/history")


def history_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state rebuilt from the history in one batch."""
    return C.latest_per_key(history_load(spark, data_dir).select(*METRIC_COLUMNS))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded history rows that the change stream lacks or holds with other values."""
    return audit_delivery(history_load(spark, data_dir), C.after_image(read_table(spark, data_dir, "change_records")))


HISTORY_ORDER = ["event_time", "game_time_elapsed", "version_id", "position"]


def history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record key, its history rows in load order (event time, then game
    time, then version and position) with the change in observed production
    since the key's previous history row (null for its first row or when
    either value is null).  The previous row is found over range segments,
    so a key with a very large history is still spread over many tasks."""
    rows = history_load(spark, data_dir).select("Product_Planet_elapsed", *HISTORY_ORDER, "production_actual")
    with_previous = previous_value(rows, "Product_Planet_elapsed", HISTORY_ORDER, "production_actual", "__previous")
    return with_previous.select(
        "Product_Planet_elapsed",
        *HISTORY_ORDER,
        "production_actual",
        (F.col("production_actual") - F.col("__previous")).alias("delta_actual"),
    )


def to_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows wrapped as insert change events."""
    return C.to_change_events(history_load(spark, data_dir))


def history_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows carried through insert change events into the catalogued
    current-state table."""
    root = load_history(spark, data_dir)
    events = C.to_change_events(H.read_history(spark, f"{root}/history"))
    parsed = events.select(C.parse_value(F.col("value"), ENVELOPE_SCHEMA).alias("envelope"))
    rows = C.after_rows(parsed)
    path = f"{root}/current_state"
    CS.upsert_table(spark, rows, path)
    table = CS.sync_catalog(spark, CATALOG_DATABASE, unique_name("history_current_state"), path)
    return CS.read_current_state(spark, table)


# ------------------------------------------------------------- publishing


def _publish(spark: SparkSession, rows: DataFrame, frames: DataFrame) -> DataFrame:
    path = scratch_dir(spark, "published")
    SP.publish_snapshots(SP.snapshot_documents(rows, frames), path)
    return SP.read_published(spark, path).select(*PUBLISHED_COLUMNS)


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every frame's rows, game by game in capture order, and return
    the documents served at the end."""
    model = FactoryModel(spark, data_dir)
    return _publish(spark, model.snapshot, model.tables.games)


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frames chosen by the snapshot cadence and return the
    documents served at the end."""
    games = read_table(spark, data_dir, "games")
    model = FactoryModel(spark, data_dir, frames=stored(_cadence(games), "exported"))
    return _publish(spark, model.snapshot, model.tables.games)
