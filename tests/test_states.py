"""State periods, shortages, replays from chosen offsets and the delivery audit, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from millwright.operators import changes as C
from millwright.operators.delivery import audit_delivery
from millwright.operators.snapshots import read_snapshot_rows
from millwright.operators.states import shortages, state_periods
from millwright.schemas import BROKER_RECORD_SCHEMA, METRIC_COLUMNS, METRIC_SCHEMA, SNAPSHOT_DOC_SCHEMA
from millwright.streaming.derived import keep_derived, read_derived, update_derived

UTC = dt.timezone.utc


def row(key, event_time, produced=0, consumed=0, **other):
    values = {"Product_Planet_elapsed": key, "event_time": event_time, "production_theoretical": produced, "consumption_theoretical": consumed,
              "game_time_elapsed": 1, "unique_game_identifier": key and key[-1]} | other
    return tuple(values.get(c) for c in METRIC_COLUMNS)


def readings():
    r = random.Random(5)
    rows = [row(f"item-{k}", r.randrange(40), r.choice([5, None, 7]), r.choice([5, 6, 9, None]), producers=r.randrange(3)) for k in (1, 1, 1, 1, 2, 3) for _ in range(30)]
    return rows + rows[:20] + [row("item-4", None, 1, 2), row("item-5", 3, 1, 2)]


def chosen(rows):
    """The preferred row of every key and event time, in order of time."""
    order = ["event_time", "game_time_elapsed", *[c for c in METRIC_COLUMNS if c not in ("event_time", "game_time_elapsed", "Product_Planet_elapsed")]]
    rank = lambda x: [(x[METRIC_COLUMNS.index(c)] is not None, x[METRIC_COLUMNS.index(c)] or 0) for c in order]
    best = {}
    for x in rows:
        key = x[METRIC_COLUMNS.index("Product_Planet_elapsed")], x[METRIC_COLUMNS.index("event_time")]
        if key[1] is not None and (key not in best or rank(x) > rank(best[key])):
            best[key] = x
    by_key = {}
    for (key, _), x in sorted(best.items()):
        by_key.setdefault(key, []).append(x)
    return by_key


def plain_periods(rows):
    time = METRIC_COLUMNS.index("event_time")
    return {(*x, after[time] if after else None) for states in chosen(rows).values() for x, after in zip(states, [*states[1:], None])}


def plain_shortages(rows):
    at, made, used = (METRIC_COLUMNS.index(c) for c in ("event_time", "production_theoretical", "consumption_theoretical"))
    out = set()
    for key, states in chosen([x for x in rows if x[made] is not None and x[used] is not None]).items():
        run = []
        for x in [*states, None]:
            if x and x[used] > x[made]:
                run.append(x)
            elif run:
                out.add((key, run[0][at], x and x[at], len(run), max(y[used] - y[made] for y in run)))
                run = []
    return out


@pytest.mark.parametrize("derive, plain", [(state_periods, plain_periods), (shortages, plain_shortages)])
def test_segments_match_plain_loops(spark, derive, plain):
    frame = spark.createDataFrame(readings(), METRIC_SCHEMA)
    for segments in (1, 5):
        assert set(map(tuple, derive(frame, segments).collect())) == plain(readings())
    assert derive(frame.limit(0)).count() == 0


@pytest.mark.parametrize("derive, plain", [(state_periods, plain_periods), (shortages, plain_shortages)])
def test_order_and_repeats_of_batches_leave_no_trace(spark, scratch, derive, plain):
    short, fine = {"produced": 1, "consumed": 3}, {"produced": 3, "consumed": 1}
    # The late rows split a period, split the shortage of item-1, join two of item-2 and end the only one of item-3.
    batches = [
        [row("item-1", t, **short) for t in (10, 30, 50)] + [row("item-2", 10, **short), row("item-2", 50, **short), row("item-3", 7, **short)],
        [row("item-2", 30, **fine)],
        [row("item-1", 20, **fine), row("item-2", 30, **short, producers=9), row("item-3", 7, **fine, producers=9)],
    ]
    everything = [x for batch in batches for x in batch]
    for run, order in enumerate([(0, 1, 2), (2, 0, 1, 1), (1, 2, 0, 2)]):
        for number, i in enumerate(order):
            update_derived(spark.createDataFrame(batches[i], METRIC_SCHEMA), number, f"{scratch}/{run}", derive, 4)
        # A batch that is run again replaces its own rows.
        update_derived(spark.createDataFrame(batches[order[-1]], METRIC_SCHEMA), len(order) - 1, f"{scratch}/{run}", derive, 4)
        assert set(map(tuple, read_derived(spark, f"{scratch}/{run}").collect())) == plain(everything)


def message(after, op="c"):
    return json.dumps({"schema": {"x": 1}, "payload": {"before": None, "after": after, "op": op}})


def records(spark, rows):
    """``(partition, offset, second, value)`` as broker records."""
    start = dt.datetime(2026, 1, 1, tzinfo=UTC)
    found = [(None, v and v.encode(), "t", p, o, start + dt.timedelta(seconds=s)) for p, o, s, v in rows]
    return spark.createDataFrame(found, BROKER_RECORD_SCHEMA)


def test_derived_tables_resume_from_their_checkpoint(spark, scratch):
    rows = spark.createDataFrame(readings(), METRIC_SCHEMA)
    rows.limit(0).write.parquet(f"{scratch}/landing")
    stream = lambda: spark.readStream.schema(METRIC_SCHEMA).parquet(f"{scratch}/landing")
    for part in (None, F.col("event_time") % 2 == 0, F.coalesce(F.col("event_time") % 2, F.lit(1)) == 1):
        if part is not None:
            rows.filter(part).write.mode("append").parquet(f"{scratch}/landing")
        keep_derived(stream(), state_periods, f"{scratch}/periods", "periods", {"availableNow": True}).awaitTermination()
        assert part is not None or read_derived(spark, f"{scratch}/periods").count() == 0
    assert set(map(tuple, read_derived(spark, f"{scratch}/periods").collect())) == plain_periods(readings())


def test_delivery_audit_neither_multiplies_nor_confuses_rows(spark):
    published = [("v1", 0, row("a-1", 9, 1, 2)), ("v1", 1, row("a-1", 9, 1, 2)), ("v1", 2, row("b-1", 9, 1, 2)), ("v1", 3, row("b-1", 9, 1, None)),
                 ("v2", 0, row("c-1", 9, 1, 2)), ("v2", 1, row("a-1", 9, 1, 2, game_time_elapsed=None)), ("v2", 2, row(None, 9)), ("v2", 3, row("d-1", 1, 4, 4, Star=None, Planet="ä "))]
    streamed = [row("a-1", 1, 1, 2)] * 3 + [row("b-1", 2, 1, None)] * 2 + [row("b-1", 3, 5, 5), row(None, 9), row("d-1", 9, 4, 4, Planet="ä")]
    published = spark.createDataFrame([(v, p, *x) for v, p, x in published], "version_id string, position int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in METRIC_SCHEMA))
    found = audit_delivery(published, spark.createDataFrame(streamed, METRIC_SCHEMA)).collect()
    assert sorted((r.version_id, r.position, r.status) for r in found) == [
        ("v1", 2, "altered"), ("v2", 0, "missing"), ("v2", 1, "missing"), ("v2", 2, "missing"), ("v2", 3, "altered"),
    ]


def test_messages_and_bodies_are_parsed_once(spark, scratch):
    """One parse in the plan, and none in the filter right above the scan."""
    records(spark, [(0, 0, 1, message({"Product_Planet_elapsed": "a"}))]).write.parquet(f"{scratch}/records")
    spark.createDataFrame([], SNAPSHOT_DOC_SCHEMA).write.parquet(f"{scratch}/docs")
    for job in (C.after_image(spark.read.parquet(f"{scratch}/records")), read_snapshot_rows(spark.read.parquet(f"{scratch}/docs"))):
        plan = job._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
