"""DuckDB SQL stating what the change-stream and snapshot jobs return.

Envelopes and snapshot bodies are parsed with DuckDB's JSON functions under
the same rules as the Spark jobs: an invalid document gives nulls, a field
whose JSON type does not fit (text in an integer field, a fraction, a number
beyond 64 bits) is null on its own, and unknown fields are ignored.
"""

from __future__ import annotations

from millwright.schemas import METRIC_FIELDS, SNAPSHOT_FIELDS

_LONG_FIELDS = {n for n, t in METRIC_FIELDS if t.typeName() == "long"}


def _field(obj: str, name: str) -> str:
    """A metric field of a JSON object, typed as the fixed schema types it."""
    path = f"'$.\"{name}\"'"
    if name in _LONG_FIELDS:
        return (
            f"CASE WHEN json_type({obj}, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({obj}, {path}) AS BIGINT) END"
        )
    return f"CASE WHEN json_type({obj}, {path}) <> 'NULL' THEN json_extract_string({obj}, {path}) END"


def _fields(obj: str, fields) -> str:
    return ",\n    ".join(f'{_field(obj, n)} AS "{n}"' for n, _ in fields)


METRIC_NAMES = [n for n, _ in METRIC_FIELDS]
ORDER_DESC = ", ".join(
    f'"{c}" DESC NULLS LAST'
    for c in ["event_time", "game_time_elapsed"] + [c for c in METRIC_NAMES if c not in ("event_time", "game_time_elapsed", "Product_Planet_elapsed")]
)
METRIC_LIST = ", ".join(f'"{c}"' for c in METRIC_NAMES)

# Records with their envelope's payload and after image as JSON objects.
RECORD_CTES = f"""
WITH recs AS (
  SELECT "partition", "offset", "timestamp", value, value IS NULL AS tombstone,
    TRY_CAST(decode(value) AS JSON) AS j
  FROM change_records
),
env AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT'
                 THEN json_extract(j, '$.payload') END AS payload
  FROM recs
),
env2 AS (
  SELECT *,
    CASE WHEN json_type(payload, '$.after') = 'OBJECT' THEN json_extract(payload, '$.after') END AS after_obj,
    CASE WHEN json_type(payload, '$.before') = 'OBJECT' THEN json_extract(payload, '$.before') END AS before_obj,
    CASE WHEN json_type(payload, '$.op') <> 'NULL' THEN json_extract_string(payload, '$.op') END AS op,
    CASE WHEN json_type(payload, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.ts_ms') AS BIGINT) END AS ts_ms
  FROM env
),
images AS (
  SELECT "partition", "offset", "timestamp",
    {_fields("after_obj", METRIC_FIELDS)}
  FROM env2
),
after_rows AS (
  SELECT * FROM images WHERE "Product_Planet_elapsed" IS NOT NULL
),
latest AS (
  SELECT {METRIC_LIST} FROM after_rows
  QUALIFY row_number() OVER (PARTITION BY "Product_Planet_elapsed" ORDER BY {ORDER_DESC}) = 1
)
"""

CHANGE_SELECTS = {
    "change_source": 'SELECT key, value, topic, "partition", "offset", "timestamp" FROM change_records',
    "parse_envelope": f"""
        SELECT "partition", "offset", op, ts_ms,
          {_field("before_obj", "Product_Planet_elapsed")} AS before_key,
          {_field("after_obj", "Product_Planet_elapsed")} AS after_key,
          {_field("after_obj", "event_time")} AS after_event_time,
          {_field("after_obj", "production_actual")} AS after_production_actual
        FROM env2""",
    "after_image": f'SELECT "partition", "offset", {METRIC_LIST} FROM after_rows',
    "latest_per_key": "SELECT * FROM latest",
    "upsert_table": "SELECT * FROM latest",
    "write_partitioned": "SELECT * FROM latest",
    "cdc_current_state": "SELECT * FROM latest",
    "stream_upsert": "SELECT * FROM latest",
    "cdc_restart_resume": "SELECT * FROM latest",
    "sync_catalog": "SELECT unique_game_identifier, count(*) AS rows FROM latest GROUP BY unique_game_identifier",
    "current_state_summary": """
        SELECT unique_game_identifier, count(*) AS keys, count(DISTINCT "Planet") AS planets,
          count(DISTINCT "Product") AS products, CAST(sum(production_theoretical) AS BIGINT) AS production_theoretical,
          max(event_time) AS latest_event_time
        FROM latest GROUP BY unique_game_identifier""",
    "current_state_for_game": """
        SELECT * FROM latest WHERE unique_game_identifier IS NOT DISTINCT FROM (
          SELECT unique_game_identifier FROM latest GROUP BY unique_game_identifier
          ORDER BY count(*) DESC, unique_game_identifier ASC NULLS LAST LIMIT 1)""",
    "cdc_current_state_arrival": f"""
        SELECT {METRIC_LIST} FROM after_rows
        QUALIFY row_number() OVER (
          PARTITION BY "Product_Planet_elapsed"
          ORDER BY floor(epoch_ms("timestamp") / 86400000) DESC, {ORDER_DESC}) = 1""",
    "cdc_replay": f""",
        starts AS (
          SELECT topic, "partition", min("offset") AS start FROM change_records
          WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY ALL
        )
        SELECT {METRIC_LIST} FROM after_rows JOIN starts USING ("partition") WHERE "offset" >= start
        QUALIFY row_number() OVER (PARTITION BY "Product_Planet_elapsed" ORDER BY {ORDER_DESC}) = 1""",
    "state_periods": f""",
        states AS (
          SELECT {METRIC_LIST} FROM after_rows WHERE event_time IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY "Product_Planet_elapsed", event_time ORDER BY {ORDER_DESC}) = 1
        )
        SELECT *, lead(event_time) OVER (PARTITION BY "Product_Planet_elapsed" ORDER BY event_time) AS valid_to FROM states""",
    "stream_shortages": f""",
        readings AS (
          SELECT "Product_Planet_elapsed", event_time, consumption_theoretical - production_theoretical AS gap FROM after_rows
          WHERE event_time IS NOT NULL AND production_theoretical IS NOT NULL AND consumption_theoretical IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY "Product_Planet_elapsed", event_time ORDER BY {ORDER_DESC}) = 1
        ),
        numbered AS (
          SELECT *, lead(event_time) OVER w AS next_time, sum(CASE WHEN gap > 0 THEN 0 ELSE 1 END) OVER w AS run
          FROM readings WINDOW w AS (PARTITION BY "Product_Planet_elapsed" ORDER BY event_time)
        )
        SELECT "Product_Planet_elapsed", min(event_time) AS started, NULLIF(arg_max(coalesce(next_time, -1), event_time), -1) AS ended,
          count(*) AS readings, max(gap) AS worst
        FROM numbered WHERE gap > 0 GROUP BY "Product_Planet_elapsed", run""",
    "change_record_quarantine": """
        SELECT "partition", "offset", "timestamp",
          CASE WHEN tombstone THEN 'tombstone' WHEN payload IS NULL THEN 'unparseable' WHEN op = 'd' THEN 'delete'
               WHEN after_obj IS NULL THEN 'no_after' ELSE 'no_key' END AS reason
        FROM env2 e
        WHERE NOT EXISTS (
          SELECT 1 FROM after_rows a WHERE a."partition" = e."partition" AND a."offset" = e."offset")""",
    "duplicate_deliveries": """
        SELECT first_partition, first_offset, copies, last_timestamp FROM (
          SELECT value,
            first("partition" ORDER BY "timestamp", "partition", "offset") AS first_partition,
            first("offset" ORDER BY "timestamp", "partition", "offset") AS first_offset,
            count(*) AS copies, max("timestamp") AS last_timestamp
          FROM change_records WHERE value IS NOT NULL GROUP BY value
        ) WHERE copies > 1""",
    "late_change_records": """
        SELECT "partition", "offset", "Product_Planet_elapsed", event_time, newer_seen FROM (
          SELECT *, max(event_time) OVER (
            PARTITION BY "Product_Planet_elapsed" ORDER BY "timestamp", "partition", "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_seen
          FROM after_rows
        ) WHERE event_time < newer_seen""",
    "production_trend": f"""
        SELECT "Product_Planet_elapsed", game_time_elapsed, event_time, production_theoretical,
          production_theoretical - lag(production_theoretical) OVER (
            PARTITION BY "Product_Planet_elapsed" ORDER BY game_time_elapsed) AS delta
        FROM (
          SELECT * FROM after_rows
          QUALIFY row_number() OVER (PARTITION BY "Product_Planet_elapsed", game_time_elapsed ORDER BY {ORDER_DESC}) = 1
        )""",
}

SNAPSHOT_NAMES = [n for n, _ in SNAPSHOT_FIELDS]
SNAPSHOT_LIST = ", ".join(f'"{c}"' for c in SNAPSHOT_NAMES)

# Distinct versions, current versions and the elements of servable bodies.
VERSION_CTES = f"""
WITH versions AS (
  SELECT * FROM snapshot_docs QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY uploaded_at) = 1
),
parsed AS (
  SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN TRY_CAST(body AS JSON) END AS arr FROM versions
),
current_versions AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, version_id DESC) = 1
),
elements AS (
  SELECT version_id, object_key, uploaded_at, CAST(pos AS INTEGER) AS position, json_extract(arr, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS pos FROM parsed WHERE arr IS NOT NULL)
),
element_rows AS (
  SELECT version_id, object_key, uploaded_at, position,
    {_fields("e", SNAPSHOT_FIELDS)}
  FROM elements
),
history AS (
  SELECT version_id, position, {", ".join(f'"{c}"' for c in SNAPSHOT_NAMES[:11])},
    CAST(floor(epoch_ms(uploaded_at) / 1000) AS BIGINT) * 1000 AS event_time, "Product_Planet_elapsed",
    (("Product" IS NULL) OR ("Planet" IS NULL) OR (game_time_elapsed IS NULL) OR ("Product_Planet_elapsed" IS NULL)
     OR length("Product") > 40 OR length("Planet") > 40 OR length("Star") > 40 OR length(unique_game_identifier) > 40
     OR length("Product_Planet_elapsed") > 120
     OR production_actual NOT BETWEEN -2147483648 AND 2147483647
     OR consumption_actual NOT BETWEEN -2147483648 AND 2147483647
     OR production_theoretical NOT BETWEEN -2147483648 AND 2147483647
     OR consumption_theoretical NOT BETWEEN -2147483648 AND 2147483647
     OR producers NOT BETWEEN -2147483648 AND 2147483647
     OR consumers NOT BETWEEN -2147483648 AND 2147483647) IS TRUE AS rejected
  FROM element_rows
)
"""


def _reasons_sql() -> str:
    checks = [
        ("null", "Product", '"Product" IS NULL'), ("length", "Product", 'length("Product") > 40'),
        ("null", "Planet", '"Planet" IS NULL'), ("length", "Planet", 'length("Planet") > 40'),
        ("length", "Star", 'length("Star") > 40'),
    ]
    for c in ("production_actual", "consumption_actual", "production_theoretical", "consumption_theoretical", "producers", "consumers"):
        checks.append(("range", c, f"{c} NOT BETWEEN -2147483648 AND 2147483647"))
    checks += [
        ("null", "game_time_elapsed", "game_time_elapsed IS NULL"),
        ("length", "unique_game_identifier", "length(unique_game_identifier) > 40"),
        ("null", "Product_Planet_elapsed", '"Product_Planet_elapsed" IS NULL'),
        ("length", "Product_Planet_elapsed", 'length("Product_Planet_elapsed") > 120'),
    ]
    # A column adds at most one reason: a null value never has a length.
    items = ", ".join(f"CASE WHEN ({cond}) IS TRUE THEN '{kind}:{col}' END" for kind, col, cond in checks)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


SNAPSHOT_SELECTS = {
    "read_snapshot": f"""
        SELECT r.object_key, r.position, {", ".join(f'r."{c}"' for c in SNAPSHOT_NAMES)}
        FROM element_rows r JOIN current_versions c ON c.version_id = r.version_id""",
    "snapshot_versions": """
        SELECT c.object_key, v.versions, c.version_id AS current_version, c.uploaded_at AS current_uploaded_at,
          c.arr IS NOT NULL AS servable, CAST(coalesce(json_array_length(c.arr), 0) AS BIGINT) AS current_rows
        FROM current_versions c JOIN (SELECT object_key, count(*) AS versions FROM versions GROUP BY object_key) v
          ON v.object_key = c.object_key""",
    "check_contract": f"""
        SELECT version_id, position, len(reasons) = 0 AS valid, reasons
        FROM (SELECT version_id, position, {_reasons_sql()} AS reasons FROM element_rows)""",
    "record_key": """
        SELECT version_id, position,
          concat_ws('-', coalesce("Product", ''), coalesce("Planet", ''), coalesce(unique_game_identifier, '')) AS record_key,
          coalesce(concat_ws('-', coalesce("Product", ''), coalesce("Planet", ''), coalesce(unique_game_identifier, ''))
                   = "Product_Planet_elapsed", false) AS matches
        FROM element_rows""",
    "history_load": f"""
        SELECT version_id, position, {METRIC_LIST} FROM history WHERE NOT rejected""",
    "stream_history_append": f"""
        SELECT version_id, position, {METRIC_LIST} FROM history WHERE NOT rejected""",
    "history_latest_per_key": f"""
        SELECT {METRIC_LIST} FROM history WHERE NOT rejected
        QUALIFY row_number() OVER (PARTITION BY "Product_Planet_elapsed" ORDER BY {ORDER_DESC}) = 1""",
    "history_current_state": f"""
        SELECT {METRIC_LIST} FROM history WHERE NOT rejected
        QUALIFY row_number() OVER (PARTITION BY "Product_Planet_elapsed" ORDER BY {ORDER_DESC}) = 1""",
}


def change_statements() -> dict[str, str]:
    out = {name: RECORD_CTES + select for name, select in CHANGE_SELECTS.items()}
    out.update({name: VERSION_CTES + select for name, select in SNAPSHOT_SELECTS.items()})
    return out
