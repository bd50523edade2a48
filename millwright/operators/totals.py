"""Contributions to per-planet, per-item totals and the snapshot metric rows.

All machine kinds on all planets and frames are combined into one bag of
contributions and aggregated once: a single grouping per frame, planet and
item, with partial aggregation before the shuffle.  Names, locations,
observed counters and the game stamp are then joined onto the (much smaller)
totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import record_key, round_rate
from millwright.operators import rates as R
from millwright.operators.machines import FRAME, MACHINE_KEY, SNAP, live_slots

CONTRIBUTION_COLUMNS = SNAP + ["kind", "slot", "item_id", "direction", "rate"]
TOTAL_KEY = SNAP + ["item_id"]

# Name given to items missing from the item catalogue, item 0 included.
UNKNOWN_ITEM = "invalid"


def _as_contribution(df: DataFrame, kind: str, direction: str | None = None) -> DataFrame:
    direction_col = F.col("direction") if direction is None else F.lit(direction)
    return df.select(
        *SNAP, F.lit(kind).alias("kind"), "slot", "item_id", direction_col.alias("direction"), F.col("rate").cast("double")
    )


def union_contributions(
    machines: DataFrame,
    veins: DataFrame,
    entities: DataFrame,
    planets: DataFrame,
    tech_protos: DataFrame,
    tech_states: DataFrame,
    context: DataFrame,
) -> DataFrame:
    """Every machine contribution of every kind, as a bag: equal rows from
    different machines or recipe positions all survive.

    Miners, researching labs and collectors have a scan each, as each needs
    other tables; all other machines share one.
    """
    parts = [
        _as_contribution(R.belt_cap(machines, veins, entities, planets, context), "miner", "produce"),
        _as_contribution(R.lab_research_rates(machines, tech_protos, tech_states, context), "lab", "consume"),
        _as_contribution(R.collector_rates(machines, planets, context), "station", "produce"),
        R.own_rates(machines, context).select(*SNAP, "kind", "slot", "item_id", "direction", "rate"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_rounded(contributions: DataFrame) -> DataFrame:
    """Contributions with ``rounded``: the rate rounded half to even."""
    return contributions.withColumn("rounded", round_rate("rate"))


def _sum_or_zero(value) -> F.Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def totals(contributions: DataFrame) -> DataFrame:
    """Capacity totals and contribution counts per frame, planet and item, in
    one aggregation.  Each contribution is rounded before it is added; null
    rates add nothing but are still counted."""
    produce = F.col("direction") == "produce"
    consume = F.col("direction") == "consume"
    rounded = round_rate("rate")
    return contributions.groupBy(*TOTAL_KEY).agg(
        _sum_or_zero(F.when(produce, rounded)).alias("production_theoretical"),
        _sum_or_zero(F.when(consume, rounded)).alias("consumption_theoretical"),
        F.count_if(produce).alias("producers"),
        F.count_if(consume).alias("consumers"),
    )


def capacity_totals(contributions: DataFrame) -> DataFrame:
    return totals(contributions).select(*TOTAL_KEY, "production_theoretical", "consumption_theoretical")


def machine_counts(contributions: DataFrame) -> DataFrame:
    return totals(contributions).select(*TOTAL_KEY, "producers", "consumers")


def join_item_names(rows: DataFrame, items: DataFrame) -> DataFrame:
    """``Product``: the item's catalogue name, or ``invalid`` for an id that
    is not in the catalogue.  The catalogue is a fixed list of a few hundred
    items and is broadcast."""
    names = F.broadcast(items.select("item_id", F.col("name").alias("__name")))
    return rows.join(names, "item_id", "left").withColumn(
        "Product", F.coalesce(F.col("__name"), F.lit(UNKNOWN_ITEM))
    ).drop("__name")


def join_location(rows: DataFrame, planets: DataFrame) -> DataFrame:
    """``Planet`` and ``Star`` display names of the row's planet in the same
    frame; rows without a planet row are dropped."""
    names = planets.select(*SNAP, F.col("planet_name").alias("Planet"), F.col("star_name").alias("Star"))
    return rows.join(names, SNAP, "inner")


def join_actuals(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Observed counters: ``total[1]`` as production and ``total[8]`` as
    consumption (0-based), each 0 when the stats row, the array or the
    position is missing."""
    observed = stats.select(
        *TOTAL_KEY,
        F.get(F.col("total"), 1).alias("__prod"),
        F.get(F.col("total"), 8).alias("__cons"),
    )
    return (
        rows.join(observed, TOTAL_KEY, "left")
        .withColumn("production_actual", F.coalesce(F.col("__prod"), F.lit(0)).cast("long"))
        .withColumn("consumption_actual", F.coalesce(F.col("__cons"), F.lit(0)).cast("long"))
        .drop("__prod", "__cons")
    )


def stamp_snapshot(rows: DataFrame, context: DataFrame) -> DataFrame:
    """``game_time_elapsed`` (the tick) and ``unique_game_identifier`` (the
    galaxy seed as decimal text) of the row's frame; rows whose frame is not
    in games are dropped."""
    seeds = context.select(*FRAME, "galaxy_seed")
    return (
        rows.join(seeds, FRAME, "inner")
        .withColumn("game_time_elapsed", F.col("tick"))
        .withColumn("unique_game_identifier", F.col("galaxy_seed").cast("string"))
        .drop("galaxy_seed")
    )


SNAPSHOT_ROW_COLUMNS = TOTAL_KEY + [
    "Product",
    "Planet",
    "Star",
    "production_actual",
    "consumption_actual",
    "production_theoretical",
    "consumption_theoretical",
    "producers",
    "consumers",
    "game_time_elapsed",
    "unique_game_identifier",
    "Product_Planet_elapsed",
]


def production_snapshot(
    contributions: DataFrame,
    context: DataFrame,
    planets: DataFrame,
    items: DataFrame,
    stats: DataFrame,
) -> DataFrame:
    """Snapshot metric rows for every frame, planet and item that a
    contribution touches: theoretical totals and counts, observed counters,
    names, the game stamp and the record key."""
    rows = totals(contributions)
    rows = join_actuals(rows, stats)
    rows = stamp_snapshot(join_location(rows, planets), context)
    rows = join_item_names(rows, items)
    rows = rows.withColumn(
        "Product_Planet_elapsed", record_key("Product", "Planet", "unique_game_identifier")
    )
    return rows.select(*SNAPSHOT_ROW_COLUMNS)


def idle_machines(machines: DataFrame, contributions: DataFrame) -> DataFrame:
    """Per frame, planet and kind: live machines and those among them with no
    contribution at all."""
    contributing = contributions.select(*MACHINE_KEY).distinct().withColumn("__busy", F.lit(True))
    live = live_slots(machines).join(contributing, MACHINE_KEY, "left")
    return live.groupBy(*SNAP, "kind").agg(
        F.count(F.lit(1)).alias("live"), F.count_if(F.col("__busy").isNull()).alias("idle")
    )
