"""Published snapshot documents: versions, current documents and elements.

A snapshot document is a JSON array of metric rows.  Each object (one per
player) is overwritten on every publication, so the store keeps versions;
the served document of an object is its newest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from millwright.functions.columns import parse_json, record_key
from millwright.schemas import RECORD_KEY, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

ELEMENTS_SCHEMA = T.ArrayType(SNAPSHOT_SCHEMA)


def parse_body(body: Column, element_schema: T.StructType = SNAPSHOT_SCHEMA) -> Column:
    """The body parsed as a JSON array of metric objects; null when the body
    is not a valid JSON array.  Absent fields are null and unknown fields are
    ignored."""
    return parse_json(body, T.ArrayType(element_schema))


def distinct_versions(docs: DataFrame) -> DataFrame:
    """One row per version; a version listed twice is the same object."""
    return docs.dropDuplicates(["version_id"])


def current_versions(docs: DataFrame) -> DataFrame:
    """Each object's current version: greatest upload time, ties broken by
    the greater version id.  ``row_number() = 1`` limits each object to one
    row before the shuffle, a version listed twice included."""
    w = Window.partitionBy("object_key").orderBy(F.desc("uploaded_at"), F.desc("version_id"))
    return docs.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def elements(versions: DataFrame, keep: tuple[str, ...] = ("version_id",)) -> DataFrame:
    """One row per element of each servable version, with its 0-based
    position and the 12 metric fields.  '[]' and invalid bodies give none.

    They are dropped after the ``posexplode_outer``: for a plain ``posexplode``, Spark would
    parse every body once more to filter them out before."""
    parsed = versions.select(*keep, parse_body(F.col("body")).alias("__elements"))
    return parsed.select(*keep, F.posexplode_outer("__elements").alias("position", "__e")).filter("position is not null").select(
        *keep, F.col("position").cast("int").alias("position"), *[F.col("__e")[c].alias(c) for c in SNAPSHOT_COLUMNS]
    )


def read_snapshot_rows(docs: DataFrame) -> DataFrame:
    """The served snapshot of every object, unfiltered: one row per element
    of the current version.  An invalid current body gives no rows, and older
    versions are not used instead."""
    return elements(current_versions(docs), keep=("object_key",))


def snapshot_versions(docs: DataFrame) -> DataFrame:
    """Per object: number of versions, the current version and whether it can
    be served, with its element count."""
    listed = distinct_versions(docs.select("object_key", "version_id"))
    counts = listed.groupBy("object_key").agg(F.count(F.lit(1)).alias("versions"))
    current = current_versions(docs).select(
        "object_key",
        F.col("version_id").alias("current_version"),
        F.col("uploaded_at").alias("current_uploaded_at"),
        parse_body(F.col("body")).alias("__elements"),
    )
    return counts.join(current, "object_key").select(
        "object_key",
        "versions",
        "current_version",
        "current_uploaded_at",
        F.col("__elements").isNotNull().alias("servable"),
        F.coalesce(F.size("__elements").cast("long"), F.lit(0).cast("long")).alias("current_rows"),
    )


def check_record_keys(rows: DataFrame, keep: tuple[str, ...] = ("version_id", "position")) -> DataFrame:
    """Rebuild each row's record key from its parts and compare it with the
    stored key (a null stored key never matches)."""
    rebuilt = record_key("Product", "Planet", "unique_game_identifier")
    matches = F.coalesce(rebuilt == F.col(RECORD_KEY), F.lit(False))
    return rows.select(*keep, rebuilt.alias("record_key"), matches.alias("matches"))


def snapshot_diff(docs: DataFrame) -> DataFrame:
    """Each object's current version against its previous one, per record
    key: ``added`` (only in the current version), ``removed`` (only in the
    previous one) or ``changed`` (in both with different figures).  Keys
    that did not change are left out.

    Both versions' elements are tagged and grouped by object and key in one
    aggregation, so no element set is collected in one place.  Where a
    version lists a key more than once, its greatest element counts; so a
    version listed twice changes nothing.  ``dense_rank() <= 2`` leaves older
    versions behind before the shuffle.
    """
    w = Window.partitionBy("object_key").orderBy(F.desc("uploaded_at"), F.desc("version_id"))
    ranked = docs.withColumn("__rank", F.dense_rank().over(w)).filter(F.col("__rank") <= 2)
    rows = elements(ranked, keep=("object_key", "version_id", "__rank")).filter(F.col(RECORD_KEY).isNotNull())
    figures = F.struct(*[c for c in SNAPSHOT_COLUMNS if c != RECORD_KEY])
    tagged = rows.select(
        "object_key",
        RECORD_KEY,
        F.when(F.col("__rank") == 1, figures).alias("__now"),
        F.when(F.col("__rank") == 2, figures).alias("__before"),
    )
    per_key = tagged.groupBy("object_key", RECORD_KEY).agg(
        F.max("__now").alias("__now"), F.max("__before").alias("__before")
    )
    change = (
        F.when(F.col("__before").isNull(), "added")
        .when(F.col("__now").isNull(), "removed")
        .when(~F.col("__now").eqNullSafe(F.col("__before")), "changed")
    )
    return per_key.select(
        "object_key",
        RECORD_KEY,
        change.alias("change"),
        F.col("__before.production_theoretical").alias("production_theoretical_before"),
        F.col("__now.production_theoretical").alias("production_theoretical_now"),
        F.col("__before.consumption_theoretical").alias("consumption_theoretical_before"),
        F.col("__now.consumption_theoretical").alias("consumption_theoretical_now"),
    ).filter(F.col("change").isNotNull())
