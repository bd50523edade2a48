"""Change-event parsing, latest row per key, quarantine and round trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from millwright.operators import changes as C
from millwright.operators.contract import check_contract
from millwright.schemas import BROKER_RECORD_SCHEMA, METRIC_COLUMNS

TOPIC = "plantcdc.factory_ops.metric_rows"


def metric(key="P-Q-1", event_time=1000, tick=1800, **over):
    row = {
        "Product": "P", "Planet": "Q", "Star": "S", "production_actual": 1, "consumption_actual": 2,
        "production_theoretical": 3, "consumption_theoretical": 4, "producers": 5, "consumers": 6,
        "game_time_elapsed": tick, "unique_game_identifier": "1", "event_time": event_time, "Product_Planet_elapsed": key,
    }
    row.update(over)
    return row


def envelope(after, op="c", before=None):
    return json.dumps({"schema": {"type": "struct"}, "payload": {"before": before, "after": after, "op": op, "ts_ms": 1}})


def records(spark, values):
    import datetime as dt

    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [
        (None, None if v is None else v.encode("utf-8"), TOPIC, 0, i, base + dt.timedelta(seconds=i))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)


def test_after_image_drops_records_without_a_row(spark):
    # Made-up change messages: a delete, a tombstone, cut-off JSON and an insert.
    values = [envelope(None, op="d", before=metric()), None, '{"schema": {"type": "str', envelope(metric())]
    df = records(spark, values)
    rows = C.after_image(df).collect()
    assert [r["offset"] for r in rows] == [3]
    kept = C.after_image(df, on_missing="keep").collect()
    assert len(kept) == 4 and all(r["Product_Planet_elapsed"] is None for r in kept[:3])
    reasons = {r["offset"]: r["reason"] for r in C.change_record_quarantine(df).collect()}
    assert reasons == {0: "delete", 1: "tombstone", 2: "unparseable"}


def test_extra_fields_ignored_and_bad_types_null_one_field(spark):
    after = metric()
    after["surprise"] = {"nested": True}
    bad = metric(key="P-Q-2")
    bad["production_actual"] = "lots"
    rows = {r["Product_Planet_elapsed"]: r for r in C.after_image(records(spark, [envelope(after), envelope(bad)])).collect()}
    assert rows["P-Q-1"]["production_actual"] == 1
    assert rows["P-Q-2"]["production_actual"] is None
    assert rows["P-Q-2"]["consumption_actual"] == 2


def test_values_beyond_32_bits_are_kept(spark):
    big = metric(production_theoretical=2**40)
    rows = C.after_image(records(spark, [envelope(big)])).collect()
    assert rows[0]["production_theoretical"] == 2**40


def test_latest_per_key_order(spark):
    rows = [metric(event_time=1000), metric(event_time=2000), metric(key="K", event_time=5, tick=1800),
            metric(key="K", event_time=5, tick=3600), metric(key="N", event_time=None), metric(key="N", event_time=None, tick=9)]
    df = spark.createDataFrame([tuple(r[c] for c in METRIC_COLUMNS) for r in rows + rows], C.METRIC_SCHEMA)
    latest = {r["Product_Planet_elapsed"]: r for r in C.latest_per_key(df).collect()}
    assert len(latest) == 3
    assert latest["P-Q-1"]["event_time"] == 2000
    assert latest["K"]["game_time_elapsed"] == 3600
    assert latest["N"]["game_time_elapsed"] == 1800


def test_change_events_round_trip(spark):
    rows = [metric(), metric(Star=None, event_time=None), metric(key="Ünïcode  key ", Product="Ünïcode  ")]
    df = spark.createDataFrame([("v", i, *[r[c] for c in METRIC_COLUMNS]) for i, r in enumerate(rows)],
                               "version_id string, position int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in C.METRIC_SCHEMA.fields))
    events = C.to_change_events(df)
    text = events.first()["value"]
    assert '"before":null' in text and '"op":"c"' in text
    back = C.after_rows(events.select(C.parse_value(F.col("value")).alias("envelope")))
    assert sorted(map(tuple, back.collect()), key=str) == sorted((tuple(r[c] for c in METRIC_COLUMNS) for r in rows), key=str)


def test_duplicates_and_late_records(spark):
    first, second = envelope(metric(event_time=2000)), envelope(metric(event_time=1000))
    df = records(spark, [first, second, first, None, None])
    dups = C.duplicate_deliveries(df).collect()
    assert [(r["first_partition"], r["first_offset"], r["copies"]) for r in dups] == [(0, 0, 2)]
    late = C.late_change_records(df).collect()
    assert [(r["offset"], r["event_time"], r["newer_seen"]) for r in late] == [(1, 1000, 2000)]


def test_contract_reasons(spark):
    part = "x" * 40
    rows = [
        metric(Product=part, Planet=part, unique_game_identifier=part, Product_Planet_elapsed="-".join([part] * 3)),
        metric(Product=None, producers=2**31),
        metric(Planet="é" * 40),
    ]
    df = spark.createDataFrame([(i, *[r[c] for c in METRIC_COLUMNS]) for i, r in enumerate(rows)],
                               "position int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in C.METRIC_SCHEMA.fields))
    out = {r["position"]: (r["valid"], r["reasons"]) for r in check_contract(df, keep=("position",)).collect()}
    assert out[0] == (False, ["length:Product_Planet_elapsed"])
    assert out[1] == (False, ["null:Product", "range:producers"])
    assert out[2] == (True, [])
