"""Ordered, per-key computations that stay parallel when one key is huge.

A window ``PARTITION BY key ORDER BY ...`` puts every row of a key into one
task.  When a single key can hold a large share of the rows, the rows are
instead range-partitioned on ``(key, order)``, so a large key is cut into
several contiguous segments.  A per-key computation then runs in two steps:
a small summary per segment, carried across the key's segments in order
(a window over segments, one row each), and the same computation within
each segment, started from the carried value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEGMENT = "__segment"


def segment_rows(df: DataFrame, key: str, order: list[str], segments: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``key`` then ``order``, tagged
    with their segment (the range partition) and checkpointed, so that later
    passes see the same segments."""
    # Without a fixed count, adaptive execution sizes the ranges (adjacent
    # small ranges are merged, so segments stay contiguous).
    ranged = df.repartitionByRange(segments, key, *order) if segments else df.repartitionByRange(key, *order)
    ordered = ranged.sortWithinPartitions(key, *order)
    return ordered.withColumn(SEGMENT, F.spark_partition_id()).checkpoint(eager=True)


def earlier_segments(key: str) -> Window:
    """Window over a key's segment summaries, every earlier segment."""
    return Window.partitionBy(key).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)


def within_segment(key: str, order: list[str]) -> Window:
    return Window.partitionBy(SEGMENT, key).orderBy(*order)


def running_max_before(df: DataFrame, key: str, order: list[str], value: str, out: str, segments: int | None = None) -> DataFrame:
    """``out`` = the greatest ``value`` among the rows of the same key that
    come earlier in ``order`` (nulls ignored; null when there is none)."""
    rows = segment_rows(df, key, order, segments)
    summary = rows.groupBy(SEGMENT, key).agg(F.max(value).alias("__segment_max"))
    carried = summary.select(SEGMENT, key, F.max("__segment_max").over(earlier_segments(key)).alias("__carried"))
    local = F.max(value).over(within_segment(key, order).rowsBetween(Window.unboundedPreceding, -1))
    joined = rows.join(carried, [SEGMENT, key])
    return joined.withColumn(out, F.greatest(F.col("__carried"), local)).drop("__carried", SEGMENT)


def previous_value(df: DataFrame, key: str, order: list[str], value: str, out: str, segments: int | None = None) -> DataFrame:
    """``out`` = ``value`` of the previous row of the same key in ``order``
    (null for a key's first row)."""
    rows = segment_rows(df, key, order, segments)
    ordering: Column = F.struct(*order)
    summary = rows.groupBy(SEGMENT, key).agg(F.max_by(F.col(value), ordering).alias("__segment_last"))
    carried = summary.select(
        SEGMENT, key, F.lag("__segment_last").over(Window.partitionBy(key).orderBy(SEGMENT)).alias("__carried")
    )
    w = within_segment(key, order)
    local = F.lag(value).over(w)
    first = F.row_number().over(w) == 1
    joined = rows.join(carried, [SEGMENT, key])
    return joined.withColumn(out, F.when(first, F.col("__carried")).otherwise(local)).drop("__carried", SEGMENT)
