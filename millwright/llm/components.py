"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.session import stored


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest id that each id reaches: ``id, root``.

    ``links`` has columns ``a`` and ``b`` of one type; direction doesn't matter.  Each
    round points every id at its smallest neighbour's smallest neighbour and
    replaces both ends of all links by it, so links inside what is already joined
    disappear.  A hot id costs no more than its links: minima are taken before
    the shuffle.
    """
    roots = stored(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("root")), "roots")
    while True:
        links = links.where(F.col("a") != F.col("b"))
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("old"), F.least("a", "b").alias("new"))
        near = stored(near, "near")
        if near.isEmpty():
            return roots
        ahead = near.select(F.col("old").alias("new"), F.col("new").alias("newer"))
        step = stored(near.join(ahead, "new").select("old", "newer"), "step")
        ends = lambda c: step.select(F.col("old").alias(c), F.col("newer").alias(f"{c}_root"))
        links = stored(
            links.join(ends("a"), "a").join(ends("b"), "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "links"
        )
        roots = stored(
            roots.join(step, F.col("root") == F.col("old"), "left").select("id", F.coalesce("newer", "root").alias("root")), "roots"
        )
