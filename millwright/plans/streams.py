"""Streaming jobs over the factory tables and the snapshot versions.

Each public function runs its streaming query over everything available
(``availableNow``), with its checkpoint and output under a fresh folder of
the shared checkpoint location, and returns the output as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.plans.factory import FactoryModel
from millwright.schemas import SNAPSHOT_ROW_SCHEMA
from millwright.session import scratch_dir
from millwright.sources import history as H
from millwright.sources.current_state import path_exists
from millwright.sources.tables import table_path
from millwright.streaming import cadence as SC
from millwright.streaming.history import stream_history_append as _stream_history
from millwright.streaming.history import version_stream

CATCH_UP = {"availableNow": True}


def stream_snapshot_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "cadence-stream")
    emitted = SC.stream_snapshot_cadence(SC.frame_stream(spark, table_path(data_dir, "games")))
    SC.start_cadence(emitted, f"{root}/frames", f"{root}/checkpoint", CATCH_UP).awaitTermination()
    return spark.read.schema("game_id string, tick bigint").parquet(f"{root}/frames")


def stream_production_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows of the frames the cadence exports, computed batch by
    batch as frames arrive."""
    root = scratch_dir(spark, "snapshot-stream")
    emitted = SC.stream_snapshot_cadence(SC.frame_stream(spark, table_path(data_dir, "games")))

    # The bonus tiers come from the fixed tech catalogue: resolved once for
    # the whole stream, not per micro-batch.
    tier_map = FactoryModel(spark, data_dir).tier_map

    def snapshot_for(frames: DataFrame) -> DataFrame:
        return FactoryModel(spark, data_dir, frames=frames, tier_map=tier_map).snapshot

    SC.start_snapshot_stream(emitted, snapshot_for, f"{root}/rows", f"{root}/checkpoint", CATCH_UP).awaitTermination()
    schema = SNAPSHOT_ROW_SCHEMA
    if not path_exists(spark, f"{root}/rows"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/rows").select(*schema.fieldNames())


def stream_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "history-stream")
    versions = version_stream(spark, table_path(data_dir, "snapshot_docs"))
    _stream_history(
        versions, f"{root}/history", f"{root}/quarantine", f"{root}/report", f"{root}/checkpoint", CATCH_UP
    ).awaitTermination()
    return H.read_history(spark, f"{root}/history")
