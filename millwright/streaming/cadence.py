"""The snapshot cadence over frames arriving as a stream.

Captured frames (rows of ``games``) arrive in capture order.  Per game the
job keeps one long, the last exported tick, in Spark's state store and
applies the throttle of :mod:`millwright.operators.cadence` to each
micro-batch; the state is checkpointed, so it survives restarts.  The
snapshot job computes the metric rows of exactly the exported frames, as
each micro-batch of exported frames arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millwright.operators.cadence import CADENCE_SCHEMA, MIN_GAP_TICKS, emitted_ticks
from millwright.operators.machines import FRAME
from millwright.schemas import GAMES_SCHEMA
from millwright.sources.tables import stream_glob

STATE_SCHEMA = "last_tick bigint"


def frame_stream(spark: SparkSession, games_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured frames as a stream of ``games`` rows from a folder (or a
    single dataset) of Parquet files."""
    reader = spark.readStream.schema(GAMES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(games_path))


def _throttle(min_gap: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = int(state.get[0]) if state.exists else 0
        frames = pd.concat(list(batches), ignore_index=True)
        frames = frames.drop_duplicates(["tick", "captured_at"]).sort_values(["captured_at", "tick"], kind="stable")
        ticks, last = emitted_ticks((int(t) for t in frames["tick"]), last, min_gap)
        state.update((last,))
        yield pd.DataFrame({"game_id": [key[0]] * len(ticks), "tick": pd.Series(ticks, dtype="int64")})

    return step


def stream_snapshot_cadence(frames: DataFrame, min_gap: int = MIN_GAP_TICKS) -> DataFrame:
    """Exported ``(game_id, tick)`` frames of a frame stream, with one
    last-exported tick per game kept across micro-batches and restarts."""
    return frames.select(*FRAME, "captured_at").groupBy("game_id").applyInPandasWithState(
        _throttle(min_gap), CADENCE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_cadence(emitted: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append the exported frames to a Parquet folder."""
    writer = emitted.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_snapshot_stream(
    emitted: DataFrame,
    snapshot_for_frames,
    output_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """For every micro-batch of exported frames, compute their metric rows
    with ``snapshot_for_frames(frames_df)`` and write them under
    ``output_path/batch_id=<id>``; a replayed batch overwrites its own
    folder, so the output stays exact."""

    def run(batch: DataFrame, batch_id: int) -> None:
        frames = batch.select(*FRAME).distinct()
        rows = snapshot_for_frames(frames)
        rows.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = emitted.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
