"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue in a random but repeatable order.  A
document's virtual finish time is the number of its source's words up to its
end, divided by the source's target; half of the document's own words are taken
off, so that each source ends within half a document of its target.  Sorting all
documents by that time interleaves the sources in proportion to their targets, and the mix takes
them in that order until its budget is used up.  A source whose target is
larger than the source joins the queue again for a second turn.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.ordering import last_taken
from millwright.session import stored
from millwright.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BLOCK = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, turns: int) -> DataFrame:
    """The words to take from each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, weigh ``weights`` in turn, and split ``share`` times all words.  No
    target exceeds ``turns`` times its source; what a source can't give is split
    among the others by weight, until every source is within its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * float(turns))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    # Words per unit of weight, if the sources that fill up earlier give all they have.
    everything = Window.partitionBy()
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    turns: int = 2,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document.

    One row for each row of ``docs``: its ``key``, ``size`` in words,
    ``source_size``, the source's ``target``, ``times`` taken and ``taken`` words.
    A source's taken words differ from its target by about half a document.  A null
    text or one without words has size 0 and is never taken; a null source is a
    source of its own; repeated rows each count.  The order depends on the keys
    and ``seed`` only, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), size.alias("size"),
        F.xxhash64(F.lit(seed), F.col(f"`{key}`").cast("string")).alias("place"),
    )
    rows = stored(rows, "sizes")
    targets = stored(source_targets(rows, weights, share, turns), "targets")

    # Words of each source up to a document: those of earlier blocks of hash values, then those of its own block.
    bits = max(0, math.ceil(math.log2(max(1, rows.count()) / ROWS_PER_BLOCK)))
    rows = rows.withColumn("block", F.shiftrightunsigned("place", 64 - bits) if bits else F.lit(0).cast("long"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("b_source"), F.col("block").alias("b_block"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("source", "block").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    goals = targets.withColumnRenamed("source", "t_source")
    queue = (
        rows.withColumn("so_far", F.sum("size").over(inside))
        .join(blocks, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("block") == F.col("b_block")))
        .join(F.broadcast(goals) if targets.count() < 100_000 else goals, F.col("source").eqNullSafe(F.col("t_source")))
        .select("key", "place", "size", "source_size", "target", (F.col("so_far") + F.col("before")).alias("so_far"))
    )
    queue = stored(queue, "queue")

    finish = lambda turn: F.try_divide(F.col("so_far") - F.col("size") / 2 + F.col("source_size") * turn, F.col("target"))
    entries = queue.where("size > 0").select("size", F.explode(F.array(*(finish(F.lit(t)) for t in range(turns)))).alias("finish"))
    last = last_taken(entries, "finish", targets.agg(F.sum("target")).first()[0] or 0.0)
    times = sum(((finish(F.lit(t)) <= F.lit(last)).cast("int") for t in range(turns)), F.lit(0))
    times = F.when(F.col("size") > 0, F.coalesce(times, F.lit(0))).otherwise(0)
    return queue.select(F.col("key").alias(key), "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it; columns unchanged.

    Rows that share a key are taken equally often.
    """
    plan = mix_sources(docs, key, **settings).where("times > 0").groupBy(F.col(key).alias("mix_key")).agg(F.max("times").alias("times"))
    rows = docs.select(F.col(f"`{key}`").alias("row_key"), F.struct("*").alias("document"))
    taken = rows.join(plan, F.col("row_key").eqNullSafe(F.col("mix_key")))
    return taken.select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents' sources by weights 5, 2 and 1 to one and a half times the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
