"""Sharding a corpus by extendible hashing.

Every row has 64 hash bits.  A directory maps prefixes of these bits to shards;
a shard over its byte limit, and only that one, splits on one more bit until
every shard fits.  Row sizes are summed once for short runs of hash values, and
all splits are decided on those sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.session import stored
from millwright.sources.tables import read_table

SHARD_BYTES = 64 << 20
# Cells per shard of average size; more cells make deeper splits rarer.
SPARE_BITS = 6


def _bits(*columns: Column) -> Column:
    """64 hash bits as text."""
    return F.lpad(F.bin(F.xxhash64(*columns)), 64, "0")


def _directory(rows: DataFrame, limit: int) -> tuple[DataFrame, list[int]]:
    """The shard of each cell of hash values: ``depth, cell, shard``, and the depths in use.

    ``rows`` has ``bits`` and ``bytes``.  A cell is a prefix of ``depth`` bits.  Its
    shard is the shortest prefix of it that fits the limit.  A cell over the limit
    holds very large rows, so few of them; it is cut into single hash values.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = min(64, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    known, depths = None, []
    while True:
        cells = stored(rows.groupBy(F.substring("bits", 1, depth).alias("cell")).agg(F.sum("bytes").alias("bytes")), "cells")
        least = depths[-1] + 1 if depths else 0
        prefixes = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(least), F.lit(depth))).alias("length"))
        prefixes = prefixes.withColumn("shard", F.substring(F.col("cell"), F.lit(1), F.col("length")))
        fitting = prefixes.groupBy("length", "shard").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") <= limit)
        shards = prefixes.join(fitting.select("length", "shard"), ["length", "shard"]).groupBy("cell").agg(F.min_by("shard", "length").alias("shard"))
        if depth == 64:
            shards = cells.select("cell").join(shards, "cell", "left").select("cell", F.coalesce("shard", "cell").alias("shard"))
        shards = stored(shards.select(F.lit(depth).alias("depth"), "cell", "shard"), "shards")
        known = shards if known is None else known.unionByName(shards)
        depths.append(depth)
        over = cells.join(shards, "cell", "left_anti")
        if depth == 64 or over.isEmpty():
            return known, depths
        rows = rows.join(over.select(F.col("cell").alias("over")), F.substring("bits", 1, depth) == F.col("over")).select("bits", "bytes")
        depth = 64


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Add a struct column ``placed`` with ``shard`` and ``bytes`` to every row.

    ``bytes`` is the UTF-8 size of the text, 0 for null.  ``shard`` is the shard's
    hash prefix, as text of 0 and 1 (empty if one shard holds all).  No shard exceeds
    ``limit`` bytes, with one exception: a single text that is larger fills a shard of
    its own.  Rows with equal key and text share all hash bits; where their sum exceeds
    the limit, they are dealt to numbered parts, such as ``0101...1-3``.  Other columns
    stay as they are, except one named ``placed``, which is replaced.
    """
    bits = _bits(F.col(f"`{key}`").cast("string"), F.col(f"`{text}`"))
    size = F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long")
    rows = stored(docs.select(bits.alias("bits"), size.alias("bytes")), "sizes")
    known, depths = _directory(rows, limit)

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "placed"]
    out = docs.select(F.struct(*kept).alias("row"), bits.alias("bits"), size.alias("bytes"))
    for i, depth in enumerate(depths):
        shards = known.where(F.col("depth") == depth).select(F.col("cell").alias(f"cell{i}"), F.col("shard").alias(f"shard{i}"))
        out = out.join(shards, F.substring("bits", 1, depth) == F.col(f"cell{i}"), "left")
    out = out.select("row", "bytes", F.coalesce(*(f"shard{i}" for i in range(len(depths)))).alias("shard"))
    if depths[-1] == 64:
        # A shard of 64 bits has a single hash value, and all its rows are alike.
        alike = Window.partitionBy("shard").orderBy("bytes")
        each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("bytes", F.lit(1))))
        parts = out.where(F.length("shard") == 64).withColumn("part", F.floor((F.row_number().over(alike) - 1) / each))
        name = F.when(F.col("part") > 0, F.concat_ws("-", "shard", "part")).otherwise(F.col("shard"))
        out = out.where(F.length("shard") < 64).unionByName(parts.select("row", "bytes", name.alias("shard")))
    return out.select("row.*", F.struct("shard", "bytes").alias("placed"))


def write_shards(docs: DataFrame, path: str, **settings) -> None:
    """Write ``docs`` as Parquet, one folder for each shard."""
    placed = assign_shards(docs, **settings)
    rows = placed.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("document"), F.col("placed.shard").alias("shard"))
    rows.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with the bytes it adds to it."""
    placed = assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "placed.bytes", "placed.shard")
