"""Segmented per-key scans agree with plain windows, whatever the number of
segments, including keys spread over many segments and null values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.functions.segments import previous_value, running_max_before


def table(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 11}"
        value = None if i % 17 == 0 else rng.randint(0, 50)
        rows.append((key, i, value))
    return spark.createDataFrame(rows, "key string, pos int, value int")


def test_running_max_before(spark):
    df = table(spark)
    w = Window.partitionBy("key").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    expected = sorted(map(tuple, df.withColumn("m", F.max("value").over(w)).collect()))
    for segments in (1, 5, 16):
        got = sorted(map(tuple, running_max_before(df, "key", ["pos"], "value", "m", segments).select("key", "pos", "value", "m").collect()))
        assert got == expected


def test_previous_value(spark):
    df = table(spark)
    w = Window.partitionBy("key").orderBy("pos")
    expected = sorted(map(tuple, df.withColumn("p", F.lag("value").over(w)).collect()))
    for segments in (1, 5, 16):
        got = sorted(map(tuple, previous_value(df, "key", ["pos"], "value", "p", segments).select("key", "pos", "value", "p").collect()))
        assert got == expected
