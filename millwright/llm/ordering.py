"""Taking rows in a global order until a budget is used up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.session import stored


def last_taken(entries: DataFrame, order: str, budget: float) -> float | None:
    """The largest ``order`` value taken when rows in that order use up ``budget`` of ``size``; None if none is."""
    lines = stored(entries.repartitionByRange(order).select("size", order, F.spark_partition_id().alias("part")), "order")
    parts = lines.groupBy("part").agg(F.sum("size").alias("words"))
    parts = parts.withColumn("before", F.sum("words").over(Window.orderBy("part")) - F.col("words"))
    part = parts.where(F.col("before") < budget).orderBy(F.desc("part")).first()
    if part is None:
        return None
    # Half of the last document may lie past the budget, so that the mix is as near to it as whole documents allow.
    inside = lines.where(F.col("part") == part["part"]).groupBy(order).agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.orderBy(order)) - F.col("size") / 2
    chosen = inside.withColumn("so_far", so_far + part["before"]).where(F.col("so_far") <= budget).agg(F.max(order)).first()[0]
    if chosen is None:
        chosen = lines.where(F.col("part") < part["part"]).agg(F.max(order)).first()[0]
    return chosen
