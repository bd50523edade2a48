"""Machine slots: which dumped slots hold a live machine, and slot census."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAP = ["game_id", "tick", "planet_id"]
FRAME = ["game_id", "tick"]
MACHINE_KEY = SNAP + ["kind", "slot"]

# Machine kinds of a planet's pools, and the struct column that holds each.
KIND_STRUCT = {
    "miner": "miner",
    "assembler": "assembler",
    "fractionator": "fractionator",
    "ejector": "launcher",
    "silo": "launcher",
    "lab": "lab",
    "station": "station",
    "generator": "generator",
}


def is_live() -> Column:
    """A slot holds a live machine when ``1 <= slot < cursor`` and its id is
    its own slot number; recycled slots keep a different id."""
    return (F.col("slot") >= 1) & (F.col("slot") < F.col("cursor")) & (F.col("id") == F.col("slot"))


def live_machines(machines: DataFrame) -> DataFrame:
    """Keep only live slots, dropping recycled slots, slots at or past the
    pool cursor and slot 0.  A null machine struct does not drop the row."""
    return machines.filter(is_live())


def live_slots(machines: DataFrame) -> DataFrame:
    """The key columns of the live slots."""
    return live_machines(machines).select(*MACHINE_KEY)


def live_of_kind(machines: DataFrame, kind: str) -> DataFrame:
    """Live machines of one kind, with the kind's struct flattened into
    columns.  The kind filter and the struct projection reach the scan."""
    struct = KIND_STRUCT[kind]
    return live_machines(machines.filter(F.col("kind") == kind)).select(*SNAP, "slot", f"{struct}.*")


def machine_census(machines: DataFrame) -> DataFrame:
    """Per frame, planet and kind: dumped slots, live, recycled and stale
    slots, and the pool cursor.  ``live + recycled + stale = slots``."""
    in_range = (F.col("slot") >= 1) & (F.col("slot") < F.col("cursor"))
    return machines.groupBy(*SNAP, "kind").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(in_range & (F.col("id") == F.col("slot"))).alias("live"),
        F.count_if(in_range & (F.col("id") != F.col("slot"))).alias("recycled"),
        F.count_if(~in_range).alias("stale"),
        F.max("cursor").alias("cursor"),
    )
