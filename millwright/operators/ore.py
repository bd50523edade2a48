"""How long the ore within reach of the miners lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import safe_div
from millwright.operators.machines import SNAP, live_machines
from millwright.operators.rates import belt_cap


def vein_miners(machines: DataFrame) -> DataFrame:
    """The live miners that dig veins; oil and water miners don't use ore up."""
    return live_machines(machines).filter((F.col("kind") == "miner") & (F.col("miner.type") == "Vein"))


def tapped_veins(machines: DataFrame) -> DataFrame:
    """Every vein that some vein miner lists, once: ``game_id, tick, planet_id, vein_id``."""
    return vein_miners(machines).select(*SNAP, F.explode("miner.veins").alias("vein_id")).distinct()


def ore_depletion(machines: DataFrame, veins: DataFrame, entities: DataFrame, planets: DataFrame, context: DataFrame) -> DataFrame:
    """Per frame, planet and ore: the amount left in all veins (``remaining``) and in those that
    miners list (``tapped``), the miners' ``rate`` in items per minute after the belt limit, and the minutes
    that the tapped ore lasts (null while nothing is mined).

    A vein listed by several miners counts once, and a listed vein that is
    missing from ``veins`` adds nothing.  Exhausted veins (product 0) belong to no ore.
    """
    ore = veins.filter(F.col("product_id") != 0).join(tapped_veins(machines).withColumn("tapped", F.lit(True)), SNAP + ["vein_id"], "left")
    amounts = ore.groupBy(*SNAP, F.col("product_id").alias("item_id")).agg(
        F.sum("amount").alias("remaining"), F.coalesce(F.sum(F.when(F.col("tapped"), F.col("amount"))), F.lit(0)).alias("tapped")
    )
    mined = belt_cap(vein_miners(machines), veins, entities, planets, context)
    rates = mined.groupBy(*SNAP, "item_id").agg(F.sum("rate").alias("rate"))
    rate = F.coalesce("rate", F.lit(0.0))
    return amounts.join(rates, SNAP + ["item_id"], "left").select(
        *SNAP, "item_id", "remaining", "tapped", rate.alias("rate"), safe_div(F.col("tapped").cast("double"), rate).alias("minutes_left")
    )
