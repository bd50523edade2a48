"""Jobs without a DuckDB statement, checked against a brute-force version,
an exact round trip or their error bounds, on the small data folder."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conftest import data_root
from millwright.operators import changes as C
from millwright.operators.snapshots import snapshot_diff
from millwright.plans import changes, factory, snapshots, streams
from millwright.schemas import METRIC_COLUMNS, RECORD_KEY

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def data_dir():
    return str(data_root() / FOLDER)


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def last_frame_rows(snapshot, frames):
    w = Window.partitionBy("game_id").orderBy(F.desc("captured_at"), F.desc("tick"))
    last = frames.select("game_id", "tick", "captured_at").dropDuplicates(["game_id", "tick"]).withColumn(
        "rn", F.row_number().over(w)).filter("rn = 1").select("game_id", "tick")
    return snapshot.join(last, ["game_id", "tick"], "left_semi")


def test_write_snapshot_serves_each_games_last_frame(spark, data_dir):
    got = snapshots.write_snapshot(spark, data_dir)
    model = factory.FactoryModel(spark, data_dir)
    expected = last_frame_rows(model.snapshot, model.tables.games)
    assert rows_of(got) == rows_of(expected, got.columns)


def test_snapshot_export_serves_last_exported_frame(spark, data_dir):
    got = snapshots.snapshot_export(spark, data_dir)
    emitted = factory.snapshot_cadence(spark, data_dir)
    model = factory.FactoryModel(spark, data_dir)
    games = model.tables.games.join(emitted, ["game_id", "tick"], "left_semi")
    expected = last_frame_rows(model.snapshot.join(emitted, ["game_id", "tick"], "left_semi"), games)
    assert rows_of(got) == rows_of(expected, got.columns)


def test_stream_cadence_equals_batch_cadence(spark, data_dir):
    assert rows_of(streams.stream_snapshot_cadence(spark, data_dir)) == rows_of(factory.snapshot_cadence(spark, data_dir))


def test_stream_snapshot_equals_snapshot_of_exported_frames(spark, data_dir):
    got = streams.stream_production_snapshot(spark, data_dir)
    emitted = factory.snapshot_cadence(spark, data_dir)
    expected = factory.production_snapshot(spark, data_dir).join(emitted, ["game_id", "tick"], "left_semi")
    assert rows_of(got) == rows_of(expected, got.columns)


def test_history_stream_equals_batch_load(spark, data_dir):
    assert rows_of(streams.stream_history_append(spark, data_dir)) == rows_of(snapshots.history_load(spark, data_dir))


def test_history_load_twice_adds_nothing(spark, data_dir, scratch):
    from millwright.sources import history as H

    docs = spark.read.parquet(f"{data_dir}/snapshot_docs.parquet")
    paths = [f"{scratch}/{p}" for p in ("h", "q", "r")]
    H.load_versions(spark, docs, *paths)
    counts = lambda: [spark.read.parquet(p).count() for p in paths]
    first = counts()
    H.load_versions(spark, docs, *paths)
    assert counts() == first
    # A load that stopped before its last write is completed by the next one.
    paths[0] = f"{scratch}/h2"
    H.load_versions(spark, docs, *paths)
    assert counts() == first


def test_change_events_round_trip_on_history(spark, data_dir):
    history = snapshots.history_load(spark, data_dir)
    events = snapshots.to_change_events(spark, data_dir)
    parsed = events.select("version_id", "position", C.parse_value(F.col("value")).alias("envelope"))
    back = C.after_rows(parsed, keep=("version_id", "position"))
    cols = ["version_id", "position", *METRIC_COLUMNS]
    assert rows_of(back, cols) == rows_of(history, cols)
    sample = json.loads(events.first()["value"])
    assert sample["payload"]["op"] == "c" and sample["payload"]["before"] is None


def test_append_history_stamps_one_load_time(spark, data_dir):
    got = snapshots.append_history(spark, data_dir)
    served = snapshots.read_snapshot(spark, data_dir)
    assert got.count() == served.count()
    times = [r[0] for r in got.select("event_time").distinct().collect()]
    assert len(times) == 1 and times[0] % 1000 == 0


def test_key_cardinality_within_bounds(spark, data_dir):
    approx = {r[0]: (r[1], r[2]) for r in changes.approx_key_cardinality(spark, data_dir).collect()}
    exact = C.after_image(spark.read.parquet(f"{data_dir}/change_records.parquet")).groupBy("unique_game_identifier").agg(
        F.count(F.lit(1)), F.count_distinct("Product_Planet_elapsed"))
    for game, rows, keys in exact.collect():
        assert approx[game][0] == rows
        assert abs(approx[game][1] - keys) <= 0.05 * keys + 1


def test_rate_quantiles_within_one_percent_of_rank(spark, data_dir):
    got = {(r["item_id"], r["direction"]): r for r in factory.approx_rate_quantiles(spark, data_dir).collect()}
    rates = factory.union_contributions(spark, data_dir).filter(F.col("rate").isNotNull())
    groups = rates.groupBy("item_id", "direction").agg(F.sort_array(F.collect_list("rate")).alias("rates")).collect()
    for g in groups:
        values, n = g["rates"], len(g["rates"])
        r = got[(g["item_id"], g["direction"])]
        assert r["contributions"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = max(0, min(n - 1, int(round(q * n)) - 1))
            ranks = [i for i, v in enumerate(values) if v == est]
            assert ranks, f"estimate {est} is not a rate of the group"
            assert min(abs(i - target) for i in ranks) <= max(1, 0.01 * n) + 1


def test_seed_schema_matches_json_inference(spark, data_dir):
    got = {r["path"]: r["data_type"] for r in changes.infer_seed_schema(spark, data_dir).collect()}
    assert got["payload.after.Product"] == "string"
    assert got["payload.after.event_time"] == "bigint"
    assert got["payload.op"] == "string"
    assert not any(p.startswith("schema") for p in got)


def test_snapshot_diff_of_the_last_two_versions(spark):
    """A version listed twice doesn't hide the one before it, and older versions don't count."""
    def version(key, name, day, **produced):
        rows = [{RECORD_KEY: k, "Product": "ore", "production_theoretical": n} for k, n in produced.items()]
        return key, name, datetime(2024, 1, day), json.dumps(rows)

    docs = [
        version("a", "v1", 1, old=1, same=9), version("a", "v2", 2, gone=4, more=5, same=7), version("a", "v3", 3, new=3, more=6, same=7),
        version("a", "v3", 3, new=3, more=6, same=7), version("b", "w1", 1, only=2), ("c", "x1", datetime(2024, 1, 1), None),
    ]
    frame = spark.createDataFrame(docs, "object_key string, version_id string, uploaded_at timestamp, body string")
    diff = snapshot_diff(frame)
    found = {tuple(r) for r in diff.select("object_key", RECORD_KEY, "change", "production_theoretical_before", "production_theoretical_now").collect()}
    assert found == {("a", "gone", "removed", 4, None), ("a", "more", "changed", 5, 6), ("a", "new", "added", None, 3), ("b", "only", "added", None, 2)}
    assert diff.count() == len(found)


def test_snapshot_diff_of_all_objects(spark, data_dir):
    """With each version listed once, the comparison is the same."""
    docs = spark.read.parquet(f"{data_dir}/snapshot_docs.parquet")
    assert rows_of(snapshots.snapshot_diff(spark, data_dir)) == rows_of(snapshot_diff(docs.dropDuplicates(["version_id"])))


def test_history_trend_matches_plain_window(spark, data_dir):
    got = snapshots.history_trend(spark, data_dir)
    order = ["event_time", "game_time_elapsed", "version_id", "position"]
    w = Window.partitionBy("Product_Planet_elapsed").orderBy(*order)
    history = snapshots.history_load(spark, data_dir)
    expected = history.select(
        "Product_Planet_elapsed", *order, "production_actual",
        (F.col("production_actual") - F.lag("production_actual").over(w)).alias("delta_actual"),
    )
    assert rows_of(got) == rows_of(expected, got.columns)
