"""Tracing shortages back through the recipes in use to the items that may cause them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.rates import recipes_in_use


def item_needs(machines: DataFrame) -> DataFrame:
    """``game_id, item_id, needs_id``: the first item is made from the second by a
    machine of the game.

    Machines repeat a few recipes many times, so recipes are made distinct
    before their two sides are combined.
    """
    recipes = recipes_in_use(machines).select("game_id", "products", "requires").distinct()
    pairs = recipes.select("game_id", "requires", F.explode("products").alias("item_id"))
    pairs = pairs.select("game_id", "item_id", F.explode("requires").alias("needs_id"))
    return pairs.filter(F.col("item_id").isNotNull() & F.col("needs_id").isNotNull()).distinct()


def shortest_reach(needs: DataFrame, starts: DataFrame) -> DataFrame:
    """What can be reached from every start, with the fewest links to it:
    ``game_id, item_id, cause_id, distance``.

    ``starts`` has ``game_id, item_id``.  Links may loop, and a start is not
    reached from itself.  Links stay within a game and join items of the catalogue, so a game's are few
    whatever the number of its machines.  Each game's search runs in one task, and links are shuffled once
    however long the chains are.
    """

    def search(links: pd.DataFrame, begin: pd.DataFrame) -> pd.DataFrame:
        found = []
        onward = {} if links.empty or begin.empty else links.groupby("item_id")["needs_id"].agg(list).to_dict()
        for start in begin["start"] if onward else ():
            seen, edge, distance = {start}, {start}, 0
            while edge:
                distance += 1
                edge = {item for near in edge for item in onward.get(near, ())} - seen
                seen |= edge
                found += [(start, item, distance) for item in edge]
        reached = pd.DataFrame(found, columns=["item_id", "cause_id", "distance"], dtype="int32")
        reached.insert(0, "game_id", begin["game"].iloc[0] if found else "")
        return reached

    # New names keep the two sides apart if one was derived from the other.
    begins = starts.select(F.col("game_id").alias("game"), F.col("item_id").alias("start")).groupBy("game")
    return needs.groupBy("game_id").cogroup(begins).applyInPandas(search, "game_id string, item_id int, cause_id int, distance int")


def bottleneck_trace(totals: DataFrame, machines: DataFrame) -> DataFrame:
    """Every short item with each other short item that it is made from, directly or over
    further recipes, the fewest recipes between them and both deficits.

    ``totals`` (capacity totals) and ``machines`` hold one frame of each game.  An item is short when its
    theoretical consumption exceeds its production, summed over all planets.
    Items in between need not be short.
    """
    deficit = F.sum(F.col("consumption_theoretical") - F.col("production_theoretical"))
    short = totals.groupBy("game_id", "item_id").agg(deficit.alias("deficit")).filter(F.col("deficit") > 0)
    reached = shortest_reach(item_needs(machines), short.select("game_id", "item_id"))
    causes = short.select("game_id", F.col("item_id").alias("cause_id"), F.col("deficit").alias("cause_deficit"))
    return (
        reached.join(short, ["game_id", "item_id"])
        .join(causes, ["game_id", "cause_id"])
        .select("game_id", "item_id", "cause_id", "distance", "deficit", "cause_deficit")
    )
