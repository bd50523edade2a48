"""Change events of the metric history table: parsing, flattening, choosing
the latest row per key, and inspecting the stream's quality.

The broker records carry the change envelope as UTF-8 JSON.  Envelopes are
parsed with a fixed schema (the message's own schema block is never read),
so unknown fields are ignored and a value that does not fit its field's type
nulls that field only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from millwright.functions.columns import parse_json
from millwright.functions.segments import previous_value, running_max_before
from millwright.schemas import ENVELOPE_SCHEMA, LATEST_ORDER, METRIC_COLUMNS, METRIC_SCHEMA, RECORD_KEY

RECORD_POSITION = ["partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def parse_value(value: Column, schema: T.StructType = ENVELOPE_SCHEMA) -> Column:
    """The envelope struct parsed from a binary or text value."""
    return parse_json(value.cast("string"), schema)


def parse_records(records: DataFrame, schema: T.StructType = ENVELOPE_SCHEMA) -> DataFrame:
    """Broker records with the parsed envelope beside their position.

    Filters on the envelope don't move below the ``explode``, where each would parse the message again.
    """
    keep = [c for c in ("topic", "partition", "offset", "timestamp") if c in records.columns]
    once = F.explode(F.array(parse_value(F.col("value"), schema)))
    return records.select(*keep, once.alias("envelope"), F.col("value").isNull().alias("tombstone"))


def parse_envelope(records: DataFrame, schema: T.StructType = ENVELOPE_SCHEMA) -> DataFrame:
    """Per record: operation, event time stamp, before and after keys and two
    after fields.  A null value or invalid JSON gives nulls."""
    parsed = parse_records(records, schema)
    p = "envelope.payload"
    return parsed.select(
        "partition",
        "offset",
        F.col(f"{p}.op").alias("op"),
        F.col(f"{p}.ts_ms").alias("ts_ms"),
        F.col(f"{p}.before.{RECORD_KEY}").alias("before_key"),
        F.col(f"{p}.after.{RECORD_KEY}").alias("after_key"),
        F.col(f"{p}.after.event_time").alias("after_event_time"),
        F.col(f"{p}.after.production_actual").alias("after_production_actual"),
    )


def after_rows(parsed: DataFrame, on_missing: str = "drop", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten parsed envelopes to their post-change row, whatever the
    operation.  ``on_missing='drop'`` drops records without an after image
    or key (deletes, tombstones, invalid JSON); ``'keep'`` keeps them as
    all-null rows.  Columns that the envelope's schema lacks are null."""
    after = F.col("envelope.payload.after")
    known = parsed.select(after.alias("after")).schema["after"].dataType.names
    flat = parsed.select(*keep, *[(after[f.name] if f.name in known else F.lit(None).cast(f.dataType)).alias(f.name) for f in METRIC_SCHEMA])
    if on_missing == "drop":
        return flat.filter(F.col(RECORD_KEY).isNotNull())
    if on_missing == "keep":
        return flat
    raise ValueError(f"on_missing must be 'drop' or 'keep', not {on_missing!r}")


def after_image(records: DataFrame, on_missing: str = "drop", keep: tuple[str, ...] = RECORD_POSITION) -> DataFrame:
    """The 13 metric columns of each record's after image, with the record's
    position."""
    return after_rows(parse_records(records), on_missing, keep)


def latest_order(columns: list[str] = LATEST_ORDER) -> list[Column]:
    """Descending order, nulls lowest, over the tie-break columns.  Strings
    compare by code point, so the choice depends only on the rows."""
    return [F.col(c).desc_nulls_last() for c in columns]


def latest_per_key(rows: DataFrame, key: str = RECORD_KEY, order: list[str] = LATEST_ORDER) -> DataFrame:
    """The newest row per key: greatest event time, then game time, then the
    remaining columns.  Identical duplicates give one row.

    ``row_number() = 1`` plans a partial group limit before the shuffle, so
    each task ships at most one row per key.
    """
    w = Window.partitionBy(key).orderBy(*latest_order(order))
    return rows.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def change_record_quarantine(records: DataFrame) -> DataFrame:
    """Records that yield no current-state row, with the first reason that
    applies: tombstone, unparseable, delete, no_after, no_key."""
    parsed = parse_records(records)
    payload = F.col("envelope.payload")
    yields_row = payload["after"][RECORD_KEY].isNotNull()
    reason = (
        F.when(yields_row, F.lit(None).cast("string"))
        .when(F.col("tombstone"), "tombstone")
        .when(payload.isNull(), "unparseable")
        .when(payload["op"] == "d", "delete")
        .when(payload["after"].isNull(), "no_after")
        .when(payload["after"][RECORD_KEY].isNull(), "no_key")
    )
    return parsed.select("partition", "offset", "timestamp", reason.alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Messages delivered more than once, byte for byte.

    The SHA-256 digest and the length stand in for a message's bytes, so no
    message is shuffled.
    """
    digest = [F.sha2("value", 256).alias("__digest"), F.length("value").alias("__length")]
    valued = records.filter(F.col("value").isNotNull()).select(*ARRIVAL_ORDER, *digest)
    groups = valued.groupBy("__digest", "__length").agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("__first"),
        F.count(F.lit(1)).alias("copies"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return groups.filter(F.col("copies") > 1).select(
        F.col("__first.partition").alias("first_partition"),
        F.col("__first.offset").alias("first_offset"),
        "copies",
        "last_timestamp",
    )


def late_change_records(records: DataFrame, segments: int | None = None) -> DataFrame:
    """After-image rows whose event time is below the greatest event time of
    an earlier-arriving row of the same key.

    The running maximum per key in arrival order is computed over range
    segments (:mod:`millwright.functions.segments`), so a key with a very
    large share of the records is still spread over many tasks.
    """
    rows = after_image(records, keep=tuple(ARRIVAL_ORDER))
    seen = running_max_before(rows, RECORD_KEY, ARRIVAL_ORDER, "event_time", "newer_seen", segments)
    return seen.filter(F.col("event_time") < F.col("newer_seen")).select(
        "partition", "offset", RECORD_KEY, "event_time", "newer_seen"
    )


def production_trend(rows: DataFrame, segments: int | None = None) -> DataFrame:
    """Per key, its snapshots in game-time order (one row per game time, the
    one latest_per_key prefers) and the change in theoretical production
    since the previous one.  The previous row is found over range segments,
    as in :func:`late_change_records`."""
    per_time = Window.partitionBy(RECORD_KEY, "game_time_elapsed").orderBy(*latest_order())
    chosen = rows.withColumn("__rn", F.row_number().over(per_time)).filter(F.col("__rn") == 1).select(
        RECORD_KEY, "game_time_elapsed", "event_time", "production_theoretical"
    )
    with_previous = previous_value(
        chosen, RECORD_KEY, ["game_time_elapsed"], "production_theoretical", "__previous", segments
    )
    delta = F.col("production_theoretical") - F.col("__previous")
    return with_previous.select(
        RECORD_KEY, "game_time_elapsed", "event_time", "production_theoretical", delta.alias("delta")
    )


def approx_key_cardinality(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per game identifier: exact row count and an estimate (HyperLogLog++)
    of the distinct record keys, to size partitions."""
    return rows.groupBy("unique_game_identifier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(RECORD_KEY, relative_error).alias("distinct_keys"),
    )


def insert_envelope(rows: DataFrame) -> Column:
    """The JSON text of an insert change event carrying the row as its after
    image: ``op`` 'c', ``before`` null and ``ts_ms`` the row's event time.
    Null fields are written explicitly."""
    after = F.struct(*[F.col(c).cast(t.dataType).alias(c) for c, t in zip(METRIC_COLUMNS, METRIC_SCHEMA.fields)])
    payload = F.struct(
        F.lit(None).cast(METRIC_SCHEMA).alias("before"),
        after.alias("after"),
        F.lit("c").alias("op"),
        F.col("event_time").alias("ts_ms"),
    )
    return F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})


def to_change_events(rows: DataFrame, keep: tuple[str, ...] = ("version_id", "position")) -> DataFrame:
    """Wrap history rows as insert change events (JSON text values)."""
    return rows.select(*keep, insert_envelope(rows).alias("value"))
