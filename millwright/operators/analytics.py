"""Reports over the snapshot metric rows and the machine contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.functions.columns import round_rate, safe_div
from millwright.operators.machines import FRAME, SNAP

TOTAL_KEY = SNAP + ["item_id"]


def item_balance(snapshot: DataFrame) -> DataFrame:
    """Net theoretical capacity per frame, planet and item, classified as
    surplus, deficit or balanced."""
    net = F.col("production_theoretical") - F.col("consumption_theoretical")
    status = F.when(net > 0, "surplus").when(net < 0, "deficit").otherwise("balanced")
    return snapshot.select(*TOTAL_KEY, "Product", net.alias("net"), status.alias("status"))


def galaxy_item_totals(snapshot: DataFrame) -> DataFrame:
    """Per frame and item, the sums over all planets of the game."""
    return snapshot.groupBy(*FRAME, "item_id", "Product").agg(
        F.count(F.lit(1)).alias("planets"),
        F.sum("production_theoretical").alias("production_theoretical"),
        F.sum("consumption_theoretical").alias("consumption_theoretical"),
        F.sum("production_actual").alias("production_actual"),
        F.sum("consumption_actual").alias("consumption_actual"),
        F.sum("producers").alias("producers"),
        F.sum("consumers").alias("consumers"),
    )


def star_item_totals(snapshot: DataFrame) -> DataFrame:
    """Per frame, star system (by exact name) and item, the theoretical sums
    over its planets."""
    return snapshot.groupBy(*FRAME, "Star", "item_id").agg(
        F.count(F.lit(1)).alias("planets"),
        F.sum("production_theoretical").alias("production_theoretical"),
        F.sum("consumption_theoretical").alias("consumption_theoretical"),
        F.sum("producers").alias("producers"),
        F.sum("consumers").alias("consumers"),
    )


def utilisation(snapshot: DataFrame) -> DataFrame:
    """Observed over theoretical production and consumption; null where the
    theoretical figure is 0."""
    def ratio(actual: str, theoretical: str):
        return safe_div(F.col(actual).cast("double"), F.col(theoretical).cast("double"))

    return snapshot.select(
        *TOTAL_KEY,
        ratio("production_actual", "production_theoretical").alias("production_ratio"),
        ratio("consumption_actual", "consumption_theoretical").alias("consumption_ratio"),
    )


def latest_frames(games: DataFrame) -> DataFrame:
    """Each game's latest captured frame: greatest ``captured_at``, then the
    greater tick."""
    latest = games.groupBy("game_id").agg(F.max(F.struct("captured_at", "tick")).alias("__latest"))
    return latest.select("game_id", F.col("__latest.tick").alias("tick"))


def top_deficits(snapshot: DataFrame, top: int = 10) -> DataFrame:
    """Each game's items with the largest theoretical shortfall, ranked by
    shortfall then item id (a top-``top`` report).  ``snapshot`` holds one
    frame of each game."""
    deficits = snapshot.groupBy("game_id", "item_id", "Product").agg(
        F.sum(F.col("consumption_theoretical") - F.col("production_theoretical")).alias("deficit")
    ).filter(F.col("deficit") > 0)
    rank = F.row_number().over(Window.partitionBy("game_id").orderBy(F.desc("deficit"), F.asc("item_id")))
    return (
        deficits.withColumn("rank", rank)
        .filter(F.col("rank") <= top)
        .select("game_id", F.col("rank").cast("int").alias("rank"), "item_id", "Product", F.col("deficit").cast("long"))
    )


def research_cube_demand(research_rates: DataFrame) -> DataFrame:
    """Per frame and cube item: rounded consumption of researching labs and
    the number of distinct labs."""
    return research_rates.groupBy(*FRAME, "item_id").agg(
        F.coalesce(F.sum(round_rate("rate")), F.lit(0)).cast("long").alias("consumption"),
        F.count_distinct("planet_id", "slot").alias("labs"),
    )


def fuel_demand(fuel_rates: DataFrame) -> DataFrame:
    """Per frame, planet and fuel item: rounded fuel burnt and the number of
    generators."""
    return fuel_rates.groupBy(*TOTAL_KEY).agg(
        F.coalesce(F.sum(round_rate("rate")), F.lit(0)).cast("long").alias("consumption"),
        F.count(F.lit(1)).alias("generators"),
    )


def key_collisions(snapshot: DataFrame) -> DataFrame:
    """Record keys standing for more than one (game, planet, item).

    Distinct triples are found first with one grouping on the full triple,
    which aggregates partially before the shuffle, so a key with very many
    rows is never collected in one task.
    """
    triples = snapshot.select("Product_Planet_elapsed", "game_id", "planet_id", "item_id").distinct()
    per_key = triples.groupBy("Product_Planet_elapsed").agg(
        F.count(F.lit(1)).alias("sources"),
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("item_id").alias("items"),
    )
    return per_key.filter(F.col("sources") > 1)


def approx_rate_quantiles(contributions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per item and direction: exact contribution count and approximate
    median, 90th and 99th percentile rates (mergeable sketches, so a hot item
    is aggregated partially on every executor)."""
    rated = contributions.filter(F.col("rate").isNotNull())
    q = F.percentile_approx("rate", [0.5, 0.9, 0.99], accuracy)
    return rated.groupBy("item_id", "direction").agg(
        F.count(F.lit(1)).alias("contributions"), q.alias("__q")
    ).select(
        "item_id",
        "direction",
        "contributions",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )
