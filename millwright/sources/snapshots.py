"""Publishing and serving snapshot documents.

A publication is one JSON document per game and frame: the array of that
frame's metric rows, null fields written explicitly.  Publishing keeps every
document as a version (``versions/``, the same shape as a versioned object
store listing) and replaces each game's served document (``current/``) with
its newest publication, in capture order.  Serving a snapshot reads the
current documents without any filter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from millwright.operators.snapshots import read_snapshot_rows
from millwright.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_DOC_SCHEMA, SNAPSHOT_SCHEMA

# Elements of a published document: the 12 metric fields plus the planet and
# item ids, which let a reader map rows back to the factory tables.
DOCUMENT_ELEMENT = T.StructType(
    [T.StructField("planet_id", T.IntegerType()), T.StructField("item_id", T.IntegerType())] + SNAPSHOT_SCHEMA.fields
)

# Spark reads up to 4,096 texts of a Parquet row group at a time, which is gigabytes for long documents.
DOCUMENTS_IN_ROW_GROUP = 64


def snapshot_documents(rows: DataFrame, frames: DataFrame) -> DataFrame:
    """One document per game and frame of ``frames``: ``(game_id, tick,
    captured_at, body)``, the body a JSON array of the frame's rows ordered
    by planet and item (``[]`` for a frame without rows).  A document holds
    one frame of one game, the unit that is published."""
    element = F.struct(*[F.col(f.name) for f in DOCUMENT_ELEMENT.fields])
    docs = rows.groupBy("game_id", "tick").agg(F.array_sort(F.collect_list(element)).alias("__elements"))
    captured = frames.select("game_id", "tick", "captured_at").dropDuplicates(["game_id", "tick"])
    stamped = captured.join(docs, ["game_id", "tick"], "left")
    body = F.coalesce(F.to_json(F.col("__elements"), {"ignoreNullFields": "false"}), F.lit("[]"))
    return stamped.select("game_id", "tick", "captured_at", body.alias("body"))


def publish_snapshots(documents: DataFrame, path: str) -> None:
    """Publish documents in capture order: all become versions, and each
    game's served document is replaced by its newest one.

    Versions are appended as ``(object_key, version_id, uploaded_at,
    size_bytes, body)``; ``current/game_id=<id>/`` is overwritten per game
    with dynamic partition overwrite, so games absent from this publication
    keep their document.
    """
    versions = documents.select(
        F.col("game_id").alias("object_key"),
        F.concat_ws("-", F.col("game_id"), F.col("tick").cast("string")).alias("version_id"),
        F.col("captured_at").alias("uploaded_at"),
        F.octet_length("body").cast("long").alias("size_bytes"),
        "body",
    )
    run_id = uuid.uuid4().hex
    (
        versions.withColumn("publication", F.lit(run_id))
        .write.mode("append")
        .option("parquet.block.row.count.limit", DOCUMENTS_IN_ROW_GROUP)
        .partitionBy("publication")
        .parquet(f"{path}/versions")
    )
    # The newest version per game of this publication, read back from what
    # was just written rather than recomputed.  Versions are ranked without their bodies.
    published = documents.sparkSession.read.schema(SNAPSHOT_DOC_SCHEMA).parquet(f"{path}/versions/publication={run_id}")
    w = Window.partitionBy("object_key").orderBy(F.desc("uploaded_at"), F.desc("version_id"))
    ranked = published.select("object_key", "version_id", "uploaded_at").withColumn("__rn", F.row_number().over(w))
    chosen = F.broadcast(ranked.filter(F.col("__rn") == 1))  # One short row per game.
    newest = published.join(chosen, ["object_key", "version_id"], "left_semi")
    (
        newest.select(F.col("object_key").alias("game_id"), F.col("body").alias("value"))
        .repartition("game_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("game_id")
        .text(f"{path}/current")
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The served documents' rows: game_id, planet_id, item_id and the 12
    metric columns."""
    current = spark.read.schema("value string, game_id string").text(f"{path}/current")
    parsed = current.select("game_id", F.explode(F.from_json("value", T.ArrayType(DOCUMENT_ELEMENT))).alias("e"))
    return parsed.select("game_id", "e.planet_id", "e.item_id", *[F.col("e")[c].alias(c) for c in SNAPSHOT_COLUMNS])


def read_snapshot(docs: DataFrame) -> DataFrame:
    """Serve the current snapshot of every object: one row per element of its
    newest version (object_key, position and the 12 metric columns)."""
    return read_snapshot_rows(docs)
