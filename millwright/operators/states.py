"""Each record key's readings over time: the periods in which its states held, and its shortages.

A reading is a key's row at one event time.  Readings arrive late, repeatedly and in any
order, so everything here is computed from the set of a key's readings alone.
Values carried from one reading to the next are found over range segments, so that
a key with a large share of all readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.segments import previous_value, running_max_before
from millwright.operators.changes import latest_per_key
from millwright.schemas import METRIC_COLUMNS, RECORD_KEY


def readings(rows: DataFrame) -> DataFrame:
    """One row per key and event time: the one that ``latest_per_key`` prefers.  Rows without an event time are dropped."""
    return latest_per_key(rows.filter(F.col("event_time").isNotNull()), [RECORD_KEY, "event_time"])


def state_periods(rows: DataFrame, segments: int | None = None) -> DataFrame:
    """Every state of every key, with ``valid_to``: the event time of the key's next state, null for its newest."""
    newest_first = readings(rows.select(*METRIC_COLUMNS)).withColumn("age", -F.col("event_time"))
    return previous_value(newest_first, RECORD_KEY, ["age"], "event_time", "valid_to", segments).select(*METRIC_COLUMNS, "valid_to")


def shortages(rows: DataFrame, segments: int | None = None) -> DataFrame:
    """Unbroken runs of readings whose theoretical consumption exceeds production: ``started``,
    ``ended`` (the first reading after the run, null if there is none), ``readings`` and the ``worst`` gap.

    Readings without either figure don't count.  A run is named by its first reading: the last start
    before a reading is a running maximum, and the reading that ends a run finds it the same way.
    """
    gap = F.col("consumption_theoretical") - F.col("production_theoretical")
    measured = readings(rows.filter(F.col("production_theoretical").isNotNull() & F.col("consumption_theoretical").isNotNull()))
    measured = measured.select(RECORD_KEY, "event_time", gap.alias("gap"), (gap > 0).alias("short"))
    linked = previous_value(measured, RECORD_KEY, ["event_time"], "short", "was_short", segments)
    was_short = F.coalesce("was_short", F.lit(False))
    linked = linked.filter(F.col("short") | was_short).withColumn("start", F.when(F.col("short") & ~was_short, F.col("event_time")))
    runs = running_max_before(linked, RECORD_KEY, ["event_time"], "start", "earlier_start", segments)
    return runs.groupBy(RECORD_KEY, F.coalesce("start", "earlier_start").alias("started")).agg(
        F.min(F.when(~F.col("short"), F.col("event_time"))).alias("ended"),
        F.count_if("short").alias("readings"),
        F.max(F.when(F.col("short"), F.col("gap"))).alias("worst"),
    )
