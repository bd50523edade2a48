"""Only complete JSON of the expected kind is read, and tables are read anew by each model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millwright.operators.changes import parse_envelope
from millwright.operators.research import prerequisite_paths
from millwright.operators.snapshots import parse_body

BODY = '[{"Product": "Iron", "Planet": "A"}, {"Product": "Coal", "Planet": "B"}]'
ENVELOPE = '{"payload": {"op": "c", "ts_ms": 5, "after": {"Product": "Iron"}}}'


def test_bodies_must_be_whole_arrays(spark):
    bad = ['{"Product": "Iron"}', BODY + " x", BODY + ", []", BODY + "]", "", "text", None, *(BODY[:i] for i in range(len(BODY)))]
    rows = spark.createDataFrame([(b,) for b in [BODY, "[]", *bad]], "body string")
    sizes = [r[0] for r in rows.select(F.when(parse_body(F.col("body")).isNotNull(), F.size(parse_body(F.col("body"))))).collect()]
    assert sizes[:2] == [2, 0] and set(sizes[2:]) == {None}


def test_envelopes_must_be_whole_objects(spark):
    values = [ENVELOPE, ENVELOPE + " {}", ENVELOPE + "x", "[]", *(ENVELOPE[:i] for i in range(len(ENVELOPE)))]
    rows = spark.createDataFrame([(0, i, bytearray(v.encode())) for i, v in enumerate(values)], "partition int, offset long, value binary")
    ops = {r["offset"]: r["op"] for r in parse_envelope(rows).collect()}
    assert ops.pop(0) == "c" and set(ops.values()) == {None}


def test_a_cycle_of_prerequisites_is_an_error(spark):
    with pytest.raises(ValueError):
        prerequisite_paths(spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "tech_id int, prerequisite_id int"))
