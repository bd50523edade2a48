"""Schemas shared by the snapshot, history, change-stream and table code."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one snapshot element, in the history table's column order
# (without event_time, which only the history table carries).
SNAPSHOT_FIELDS = [
    ("Product", T.StringType()),
    ("Planet", T.StringType()),
    ("Star", T.StringType()),
    ("production_actual", T.LongType()),
    ("consumption_actual", T.LongType()),
    ("production_theoretical", T.LongType()),
    ("consumption_theoretical", T.LongType()),
    ("producers", T.LongType()),
    ("consumers", T.LongType()),
    ("game_time_elapsed", T.LongType()),
    ("unique_game_identifier", T.StringType()),
    ("Product_Planet_elapsed", T.StringType()),
]

SNAPSHOT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS]

# The six count columns, which the history table stores as 32-bit integers.
COUNT_COLUMNS = [
    "production_actual",
    "consumption_actual",
    "production_theoretical",
    "consumption_theoretical",
    "producers",
    "consumers",
]

# The 13 columns of the history and current-state tables, in table order.
METRIC_FIELDS = SNAPSHOT_FIELDS[:11] + [("event_time", T.LongType())] + SNAPSHOT_FIELDS[11:]
METRIC_COLUMNS = [name for name, _ in METRIC_FIELDS]

SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS])
METRIC_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in METRIC_FIELDS])

# Upsert key and partition column of the current-state table.
RECORD_KEY = "Product_Planet_elapsed"
PARTITION_COLUMN = "unique_game_identifier"

# Tie-break order of latest_per_key after event_time: game time, then the
# remaining columns in table order.  Together they make the choice depend only
# on the rows.
LATEST_ORDER = ["event_time", "game_time_elapsed"] + [
    c for c in METRIC_COLUMNS if c not in ("event_time", "game_time_elapsed", RECORD_KEY)
]

SOURCE_BLOCK = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("server_id", T.LongType()),
        T.StructField("gtid", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("thread", T.LongType()),
        T.StructField("query", T.StringType()),
    ]
)

TRANSACTION_BLOCK = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("total_order", T.LongType()),
        T.StructField("data_collection_order", T.LongType()),
    ]
)

# The change envelope.  The top-level "schema" block of each message is left
# out on purpose: it is most of every message and nothing reads it, and
# from_json only skips parsing fields that the schema does not name.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("before", METRIC_SCHEMA),
                    T.StructField("after", METRIC_SCHEMA),
                    T.StructField("source", SOURCE_BLOCK),
                    T.StructField("op", T.StringType()),
                    T.StructField("ts_ms", T.LongType()),
                    T.StructField("transaction", TRANSACTION_BLOCK),
                ]
            ),
        )
    ]
)

# A narrower envelope for jobs that only need the post-change row and the
# operation.
AFTER_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("after", METRIC_SCHEMA),
                    T.StructField("op", T.StringType()),
                ]
            ),
        )
    ]
)

# The columns of a message-broker record as the Kafka source delivers them.
BROKER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

SNAPSHOT_DOC_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

GAMES_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("tick", T.LongType()),
        T.StructField("galaxy_seed", T.LongType()),
        T.StructField("mining_speed_scale", T.DoubleType()),
        T.StructField("oil_speed_multiplier", T.DoubleType()),
        T.StructField("tech_speed", T.IntegerType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

# Snapshot metric rows as the production accounting produces them: the frame,
# planet and item beside the 12 metric columns.
SNAPSHOT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("tick", T.LongType()),
        T.StructField("planet_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
    ]
    + SNAPSHOT_SCHEMA.fields
)
