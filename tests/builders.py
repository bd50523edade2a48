"""Small hand-built factory tables for formula tests.

Every value here is invented for the tests; the schemas are the ones of the
factory tables, read from the smallest data folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from conftest import data_root

STRUCTS = ("miner", "assembler", "fractionator", "launcher", "lab", "station", "generator")
KIND_STRUCT = {
    "miner": "miner", "assembler": "assembler", "fractionator": "fractionator", "ejector": "launcher",
    "silo": "launcher", "lab": "lab", "station": "station", "generator": "generator",
}


def schema_of(spark: SparkSession, table: str):
    return spark.read.parquet(str(data_root() / "sf0.001" / f"{table}.parquet")).schema


def machine(kind: str, slot: int = 1, game: str = "g1", tick: int = 3600, planet: int = 1, cursor: int | None = None,
            machine_id: int | None = None, **fields) -> dict:
    row = {
        "game_id": game, "tick": tick, "planet_id": planet, "kind": kind, "slot": slot,
        "id": slot if machine_id is None else machine_id, "cursor": slot + 1 if cursor is None else cursor,
    }
    for s in STRUCTS:
        row[s] = None
    row[KIND_STRUCT[kind]] = fields
    return row


def frame_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``table``'s schema; struct fields not given are null."""
    schema = schema_of(spark, table)
    full = []
    for r in rows:
        out = {}
        for f in schema.fields:
            v = r.get(f.name)
            if isinstance(v, dict) and hasattr(f.dataType, "fields"):
                v = {sf.name: v.get(sf.name) for sf in f.dataType.fields}
            out[f.name] = v
        full.append(out)
    return spark.createDataFrame(full, schema)


def game(game_id: str = "g1", tick: int = 3600, seed: int = 7, scale: float = 1.0, oil: float = 4e-5, tech_speed: int = 1,
         captured_at: dt.datetime | None = None) -> dict:
    return {
        "game_id": game_id, "tick": tick, "galaxy_seed": seed, "mining_speed_scale": scale,
        "oil_speed_multiplier": oil, "tech_speed": tech_speed,
        "captured_at": captured_at or dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=tick / 60),
    }


def planet(game_id: str = "g1", tick: int = 3600, planet_id: int = 1, name: str = "Planet A", star: str = "Star A",
           water: int = 0, heat: float = 0.0, cost: float = 0.0) -> dict:
    return {
        "game_id": game_id, "tick": tick, "planet_id": planet_id, "planet_name": name, "star_name": star,
        "water_item_id": water, "gas_total_heat": heat, "collectors_work_cost": cost,
    }


def context_rows(spark: SparkSession, games: list[dict], inc: float = 0.25, acc: float = 1.0) -> DataFrame:
    """A frame context with fixed bonuses, as the research operators give."""
    rows = [{**g, "bonus_index": 4, "inc": inc, "acc": acc} for g in games]
    schema = (
        "game_id string, tick bigint, galaxy_seed bigint, mining_speed_scale double, oil_speed_multiplier double, "
        "tech_speed int, captured_at timestamp, bonus_index int, inc double, acc double"
    )
    return spark.createDataFrame(rows, schema)
