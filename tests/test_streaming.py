"""Streaming jobs: the cadence across restarts and the change-stream upsert
across micro-batches, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from millwright.operators.cadence import emitted_ticks, snapshot_cadence
from millwright.operators.changes import after_image, latest_per_key
from millwright.plans.changes import stage_day_batches
from millwright.schemas import BROKER_RECORD_SCHEMA, GAMES_SCHEMA, METRIC_COLUMNS
from millwright.streaming import cadence as SC

EXAMPLE = [100, 1800, 1900, 3599, 3500, 3700, 5400, 5500]


def frames(spark, ticks, start=0, game="g"):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(game, t, 7, 1.0, 4e-5, 1, base + dt.timedelta(minutes=start + i)) for i, t in enumerate(ticks)]
    return spark.createDataFrame(rows, GAMES_SCHEMA)


def test_throttle_fold():
    assert emitted_ticks(EXAMPLE)[0] == [1800, 3700, 5500]
    first, last = emitted_ticks(EXAMPLE[:4])
    second, _ = emitted_ticks(EXAMPLE[4:], last)
    assert first + second == [1800, 3700, 5500]


def test_batch_cadence_counts_repeated_frames_once(spark):
    df = frames(spark, EXAMPLE).unionByName(frames(spark, EXAMPLE))
    out = sorted(r["tick"] for r in snapshot_cadence(df).collect())
    assert out == [1800, 3700, 5500]


def test_stream_cadence_survives_restart(spark, scratch):
    landing, out, ck = f"{scratch}/frames", f"{scratch}/out", f"{scratch}/ck"
    frames(spark, EXAMPLE[:4]).write.parquet(f"{landing}/part1")
    emitted = SC.stream_snapshot_cadence(SC.frame_stream(spark, f"{landing}/*"))
    SC.start_cadence(emitted, out, ck, {"availableNow": True}).awaitTermination()
    frames(spark, EXAMPLE[4:], start=10).write.parquet(f"{landing}/part2")
    emitted = SC.stream_snapshot_cadence(SC.frame_stream(spark, f"{landing}/*"))
    SC.start_cadence(emitted, out, ck, {"availableNow": True}).awaitTermination()
    got = sorted(r["tick"] for r in spark.read.parquet(out).collect())
    assert got == [1800, 3700, 5500]


def change_records(spark, count=60, keys=7):
    # Made-up insert events; event times go back for some keys to test late rows.
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(count):
        key = f"P{i % keys}-Q-{i % 3}"
        after = {c: None for c in METRIC_COLUMNS}
        after.update({"Product": f"P{i % keys}", "Planet": "Q", "unique_game_identifier": str(i % 3),
                      "game_time_elapsed": 1800 * i, "event_time": 1000 * ((i * 37) % 50), "Product_Planet_elapsed": key,
                      "production_theoretical": i})
        value = json.dumps({"payload": {"before": None, "after": after, "op": "c", "ts_ms": 0}})
        rows.append((None, value.encode(), "plantcdc.factory_ops.metric_rows", i % 2, i, base + dt.timedelta(hours=i)))
    return spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)


def test_a_staged_day_is_one_file(spark, scratch):
    staged = stage_day_batches(spark, change_records(spark).repartition(6), f"{scratch}/days")
    assert staged.count() == 60
    assert [len(list(day.glob("*.parquet"))) for day in Path(scratch, "days").glob("batch_day=*")] == [1, 1, 1]


def test_segmented_cadence_equals_sequential_fold(spark):
    import random

    from millwright.operators.cadence import entry_candidates

    rng = random.Random(7)
    games = {}
    for g in range(4):
        ticks, t = [], 0
        for _ in range(300):
            t += rng.choice([-5000, -100, 1, 50, 900, 1799, 1800, 2000, 2500])
            if t not in ticks:  # a (game, tick) pair names one frame
                ticks.append(t)
        games[f"g{g}"] = ticks
    expected = sorted((g, t) for g, ticks in games.items() for t in emitted_ticks(ticks)[0])
    rows = [r for g, ticks in games.items() for r in frames(spark, ticks, game=g).collect()]
    df = spark.createDataFrame(rows, GAMES_SCHEMA)
    for segments in (1, 7, 23):
        got = sorted((r["game_id"], r["tick"]) for r in snapshot_cadence(df, segments=segments).collect())
        assert got == expected
    # Entry candidates agree with a direct fold for every incoming state.
    ticks = games["g0"][:120]
    bound = 5000
    cands = entry_candidates(ticks, bound)
    for last in range(bound - 1799, bound + 1, 97):
        _, end = emitted_ticks(ticks, last)
        first = next(((t, e) for t, e in cands if t - last >= 1800), None)
        assert (first[1] if first else last) == end
