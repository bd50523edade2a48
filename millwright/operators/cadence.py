"""The snapshot cadence: which captured frames a game exports.

A game exports a frame when its tick is at least 1,800 (30 game seconds)
past the last *exported* tick, starting from 0.  It is a greedy throttle over
the frames in capture order, not a window: after a reload the clock goes back
and nothing is exported until the tick passes the last export plus 1,800.

Each decision depends on the previous export, so the rule is a sequential
fold per game.  To keep a game with a very large share of the frames from
landing in one task, the batch job runs it as a segmented scan:

1. frames are range-partitioned and sorted by game and capture order, so a
   large game is cut into several segments (partitions);
2. per segment, the greatest tick before it (from the segments before) bounds
   the incoming state: the last exported tick lies within 1,800 below it;
3. per segment, the few frames that can be the first export for any incoming
   state in that range are listed with the state each leaves at the
   segment's end (at most one per tick value in a 1,800-tick range, usually
   one or two);
4. per game, the incoming state of each segment is resolved in segment
   order from those short lists;
5. per segment, the fold runs from its resolved incoming state and emits.

Only per-segment summaries are grouped by game; frame rows stay in their
partition.  The streaming job keeps the same state, one long per game, in
Spark's state store (:mod:`millwright.streaming.cadence`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.operators.machines import FRAME

# Minimum gap, in ticks, between two exported frames of a game.
MIN_GAP_TICKS = 1800

CADENCE_SCHEMA = "game_id string, tick bigint"
ORDER = ["game_id", "captured_at", "tick"]


def emitted_ticks(ticks: Iterable[int], last: int = 0, min_gap: int = MIN_GAP_TICKS) -> tuple[list[int], int]:
    """Apply the throttle to ticks in capture order.

    Returns the emitted ticks and the new last-emitted tick.
    """
    out: list[int] = []
    for tick in ticks:
        if tick - last >= min_gap:
            out.append(tick)
            last = tick
    return out, last


def entry_candidates(ticks: list[int], bound: int, min_gap: int = MIN_GAP_TICKS) -> list[tuple[int, int]]:
    """For a segment's ticks in capture order and an incoming state known to
    lie in ``(bound - min_gap, bound]``: every frame that can be the
    segment's first export, as ``(tick, state at the segment's end)``.

    A frame can only be first if its tick beats every earlier tick of the
    segment and ``bound``; the list stops at the first frame that is exported
    for every incoming state in the range.  Walks that reach an export
    already walked reuse its end state.
    """
    firsts: list[int] = []
    best = bound
    for i, t in enumerate(ticks):
        if t > best:
            firsts.append(i)
            best = t
            if t >= bound + min_gap:
                break
    end_of: dict[int, int] = {}
    out = []
    for i in firsts:
        path = [i]
        last = ticks[i]
        end = None
        for j in range(i + 1, len(ticks)):
            if ticks[j] - last >= min_gap:
                if j in end_of:
                    end = end_of[j]
                    break
                path.append(j)
                last = ticks[j]
        if end is None:
            end = last
        for p in path:
            end_of[p] = end
        out.append((ticks[i], end))
    return out


def _segment_frames(games: DataFrame, segments: int | None) -> DataFrame:
    frames = games.select(*FRAME, "captured_at").dropDuplicates(FRAME)
    # Without a fixed count, adaptive execution sizes the ranges (adjacent
    # small ranges are merged, so segments stay contiguous).
    ranged = frames.repartitionByRange(segments, *ORDER) if segments else frames.repartitionByRange(*ORDER)
    ordered = ranged.sortWithinPartitions(*ORDER)
    # The segment is the range partition; checkpointing fixes which frames
    # each segment holds for the passes below.
    return ordered.withColumn("segment", F.spark_partition_id()).checkpoint(eager=True)


def _candidates_fn(min_gap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        rows = []
        if len(pdf):
            pdf = pdf.sort_values(["segment", *ORDER], kind="stable")
            for (segment, game), part in pdf.groupby(["segment", "game_id"], sort=False):
                bound = int(part["bound"].iloc[0])
                for tick, end in entry_candidates([int(t) for t in part["tick"]], bound, min_gap):
                    rows.append((int(segment), game, tick, end))
        yield pd.DataFrame(rows, columns=["segment", "game_id", "first_tick", "end_tick"])

    return run


def _emit_fn(min_gap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        games, ticks = [], []
        if len(pdf):
            pdf = pdf.sort_values(["segment", *ORDER], kind="stable")
            for (_, game), part in pdf.groupby(["segment", "game_id"], sort=False):
                out, _ = emitted_ticks((int(t) for t in part["tick"]), int(part["last_in"].iloc[0]), min_gap)
                games.extend([game] * len(out))
                ticks.extend(out)
        yield pd.DataFrame({"game_id": games, "tick": pd.Series(ticks, dtype="int64")})

    return run


def _resolve_fn(min_gap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        game = pdf["game_id"].iloc[0]
        last = 0
        out = []
        for segment, part in pdf.sort_values(["segment", "first_tick"]).groupby("segment", sort=True):
            out.append((int(segment), game, last))
            for first, end in zip(part["first_tick"], part["end_tick"]):
                if pd.notna(first) and int(first) - last >= min_gap:
                    last = int(end)
                    break
        return pd.DataFrame(out, columns=["segment", "game_id", "last_in"])

    return run


def snapshot_cadence(games: DataFrame, min_gap: int = MIN_GAP_TICKS, segments: int | None = None) -> DataFrame:
    """The ``(game_id, tick)`` frames each game exports, per the throttle.
    A frame logged twice counts once."""
    frames = _segment_frames(games, segments)
    per_segment = frames.groupBy("segment", "game_id").agg(F.max("tick").alias("segment_max"))
    before = Window.partitionBy("game_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_segment.withColumn(
        "bound", F.greatest(F.coalesce(F.max("segment_max").over(before), F.lit(0)), F.lit(0)).cast("long")
    ).select("segment", "game_id", "bound")
    candidates = frames.join(bounds, ["segment", "game_id"]).mapInPandas(
        _candidates_fn(min_gap), "segment int, game_id string, first_tick bigint, end_tick bigint"
    )
    # Every segment of a game takes part in the resolution, with or without
    # candidates.
    listed = bounds.select("segment", "game_id").join(candidates, ["segment", "game_id"], "left")
    entry = listed.groupBy("game_id").applyInPandas(_resolve_fn(min_gap), "segment int, game_id string, last_in bigint")
    return frames.join(entry, ["segment", "game_id"]).mapInPandas(_emit_fn(min_gap), CADENCE_SCHEMA)


def cadence_frames(machines: DataFrame, emitted: DataFrame) -> DataFrame:
    """Machine rows of the exported frames only, each once."""
    return machines.join(emitted.select(*FRAME).distinct(), FRAME, "left_semi").select(
        *FRAME, "planet_id", "kind", "slot"
    )
