"""Research state: prerequisite graph, bonus tech tiers and per-frame bonuses.

Assemblers and labs run faster or yield more once the proliferator techs are
researched.  The three bonus techs are found by name, ranked so that a tech
comes ahead of its prerequisites, and each frame's best unlocked tier selects
a row of the bonus table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.operators.machines import FRAME, SNAP, live_machines

# Substring that marks the bonus-granting (proliferator) techs in the game's
# tech names.
PROLIFERATOR_PATTERN = "增产剂"

# Bonus-table index granted by the highest unlocked tier: tier 3, 2, 1, none.
TIER_BONUS_INDEX = {3: 4, 2: 2, 1: 1}


def match_techs(techs: DataFrame, pattern: str = PROLIFERATOR_PATTERN) -> DataFrame:
    """Techs whose name contains ``pattern`` as an exact substring."""
    return techs.filter(F.col("name").contains(pattern)).select("tech_id", "name")


def prerequisite_edges(techs: DataFrame, within: DataFrame | None = None) -> DataFrame:
    """Direct prerequisite links ``(tech_id, prerequisite_id)``.

    Links to ids that are not techs (or, with ``within``, not among the given
    techs) are ignored; repeated links count once.
    """
    nodes = (within if within is not None else techs).select("tech_id")
    edges = techs.join(nodes, "tech_id", "left_semi").select(
        "tech_id", F.explode("pre_techs").alias("prerequisite_id")
    )
    known = nodes.withColumnRenamed("tech_id", "prerequisite_id")
    return edges.join(known, "prerequisite_id", "left_semi").filter(
        F.col("tech_id") != F.col("prerequisite_id")
    ).distinct()


def prerequisite_paths(edges: DataFrame) -> DataFrame:
    """All pairs ``(tech_id, prerequisite_id)`` joined by a chain of links,
    with the fewest (``shortest``) and the most (``longest``) links.

    Path doubling: each round joins the pairs with themselves, so after ``r``
    rounds every chain of up to ``2**r`` links is covered; min-plus and
    max-plus composition keep both lengths exact.  The loop stops at the first
    round that changes nothing; a tech that requires itself over others would
    have endless chains and raises an error.  Each round's pairs are checkpointed to the shared
    checkpoint folder: the next round reads them, and the plan does not
    double with every round.
    """
    pairs = edges.select(
        "tech_id", "prerequisite_id", F.lit(1).alias("shortest"), F.lit(1).alias("longest")
    ).checkpoint(eager=True)
    signature = pairs.agg(F.count(F.lit(1)), F.sum("shortest"), F.sum("longest")).first()
    while True:
        left = pairs.alias("l")
        right = pairs.alias("r")
        composed = left.join(right, F.col("l.prerequisite_id") == F.col("r.tech_id")).select(
            F.col("l.tech_id").alias("tech_id"),
            F.col("r.prerequisite_id").alias("prerequisite_id"),
            (F.col("l.shortest") + F.col("r.shortest")).alias("shortest"),
            (F.col("l.longest") + F.col("r.longest")).alias("longest"),
        )
        merged = (
            pairs.unionByName(composed)
            .groupBy("tech_id", "prerequisite_id")
            .agg(F.min("shortest").alias("shortest"), F.max("longest").alias("longest"))
            .checkpoint(eager=True)
        )
        new_signature = merged.agg(F.count(F.lit(1)), F.sum("shortest"), F.sum("longest")).first()
        pairs = merged
        if not pairs.filter(F.col("tech_id") == F.col("prerequisite_id")).isEmpty():
            raise ValueError("tech prerequisites form a cycle")
        if new_signature == signature:
            break
        signature = new_signature
    return pairs


def tech_prerequisite_depth(techs: DataFrame) -> DataFrame:
    """Per tech: ``depth``, the links in its longest prerequisite chain (0
    without known prerequisites), and ``ancestors``, the distinct techs that
    must be researched before it."""
    paths = prerequisite_paths(prerequisite_edges(techs))
    below = paths.groupBy("tech_id").agg(
        F.max("longest").alias("depth"), F.count(F.lit(1)).alias("ancestors")
    )
    return techs.select("tech_id").join(below, "tech_id", "left").select(
        "tech_id",
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        F.coalesce("ancestors", F.lit(0)).cast("long").alias("ancestors"),
    )


def tech_prerequisite_closure(techs: DataFrame) -> DataFrame:
    """Every tech with each tech reachable through its prerequisites and the
    fewest links between them."""
    paths = prerequisite_paths(prerequisite_edges(techs))
    return paths.select("tech_id", "prerequisite_id", F.col("shortest").cast("int").alias("distance"))


def chain_depths(techs: DataFrame) -> DataFrame:
    """``tech_id, depth``: each tech's longest chain of prerequisites among the given techs.

    For a few techs (``tech_id, pre_techs``): they are gathered in one array, over which the depths are
    raised once for each tech, so that the result is a single plan.  A loop raises an error.
    """
    # After one pass per tech, no chain without a loop can grow any more.
    raised = """map_from_entries(transform(techs, t -> struct(t.tech_id, coalesce(array_max(transform(
        filter(t.pre_techs, p -> p <> t.tech_id and map_contains_key(depths, p)), p -> depths[p] + 1)), 0))))"""
    start = "map_from_entries(transform(techs, t -> struct(t.tech_id, 0)))"
    depths = F.expr(f"aggregate(sequence(1, size(techs)), {start}, (depths, pass) -> {raised})")
    gathered = techs.agg(F.collect_list(F.struct("tech_id", "pre_techs")).alias("techs")).filter(F.size("techs") > 0)
    rows = gathered.select(F.size("techs").alias("n"), F.explode(depths).alias("tech_id", "depth"))
    checked = F.when(F.col("depth") < F.col("n"), F.col("depth")).otherwise(F.raise_error(F.lit("tech prerequisites form a cycle")).cast("int"))
    return rows.select("tech_id", checked.alias("depth"))


def rank_tech_tiers(techs: DataFrame, pattern: str = PROLIFERATOR_PATTERN) -> DataFrame:
    """Rank the matched bonus techs into tiers 3, 2 and 1.

    A matched tech's depth is its longest chain of prerequisites that stays
    within the matched techs.  Sorting by depth descending, then id, puts a
    tech ahead of its prerequisites; the first three get tiers 3, 2, 1.
    """
    matched = techs.filter(F.col("name").contains(pattern)).select("tech_id", "pre_techs")
    # A ranking of the matched techs only: a handful of catalogue rows.
    rank = F.row_number().over(Window.orderBy(F.desc("depth"), F.asc("tech_id")))
    return (
        chain_depths(matched)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= 3)
        .select((F.lit(4) - F.col("rank")).cast("int").alias("tier"), "tech_id", "depth")
    )


def tier_techs(tiers: DataFrame) -> dict[int, int]:
    """The tier-to-tech map as a small dict (at most three rows)."""
    return {int(r["tier"]): int(r["tech_id"]) for r in tiers.select("tier", "tech_id").collect()}


def frames(games: DataFrame) -> DataFrame:
    """One row per captured frame; a frame logged twice counts once."""
    return games.dropDuplicates(FRAME)


def highest_unlocked_tier(games: DataFrame, tech_states: DataFrame, tiers: dict[int, int]) -> DataFrame:
    """Per distinct frame, the bonus index of the highest unlocked tier: 4
    for tier 3, 2 for tier 2, 1 for tier 1, else 0.  Lower tiers need not be
    unlocked; a missing state counts as locked; fewer than three tiers give 0.
    """
    frame_keys = frames(games).select(*FRAME)
    if len(tiers) < 3:
        return frame_keys.withColumn("bonus_index", F.lit(0))
    index = F.lit(0)
    for tier in (1, 2, 3):
        index = F.when(F.col("tech_id") == F.lit(tiers[tier]), F.lit(TIER_BONUS_INDEX[tier])).otherwise(index)
    unlocked = (
        tech_states.filter(F.col("tech_id").isin(list(tiers.values())) & F.col("unlocked"))
        .groupBy(*FRAME)
        .agg(F.max(index).alias("bonus_index"))
    )
    return frame_keys.join(unlocked, FRAME, "left").select(
        *FRAME, F.coalesce("bonus_index", F.lit(0)).cast("int").alias("bonus_index")
    )


def frame_context(games: DataFrame, tech_states: DataFrame, tiers: dict[int, int], bonus_levels: DataFrame) -> DataFrame:
    """Per distinct frame: game settings, galaxy seed and the best unlocked
    bonus with its productivity (``inc``) and speed (``acc``) values.

    The bonus table is a fixed 11-row catalogue and is broadcast.
    """
    bonus = highest_unlocked_tier(games, tech_states, tiers)
    settings = frames(games).select(
        *FRAME, "galaxy_seed", "mining_speed_scale", "oil_speed_multiplier", "tech_speed", "captured_at"
    )
    return settings.join(bonus, FRAME, "left").join(
        F.broadcast(bonus_levels.select("bonus_index", "inc", "acc")), "bonus_index", "left"
    )


def join_bonuses(machines: DataFrame, context: DataFrame) -> DataFrame:
    """Every live assembler and lab whose frame is in games, with its frame's
    bonus index, ``inc``, ``acc`` and settings."""
    crafters = live_machines(machines.filter(F.col("kind").isin("assembler", "lab"))).select(*SNAP, "kind", "slot")
    return crafters.join(context, FRAME, "inner").select(
        *SNAP,
        "kind",
        "slot",
        "bonus_index",
        "inc",
        "acc",
        "mining_speed_scale",
        "oil_speed_multiplier",
        "tech_speed",
    )
