"""Worked examples of every rate formula, on hand-built machines."""

from __future__ import annotations

import pytest

from builders import context_rows, frame_df, game, machine, planet, schema_of
from millwright.functions.columns import round_rate
from millwright.operators import rates as R
from millwright.operators import totals as TT


def empty(spark, table):
    return spark.createDataFrame([], schema_of(spark, table))


def rates_by_slot(df, column="rate"):
    return {r["slot"]: r[column] for r in df.collect()}


def test_miner_rates_per_type(spark):
    machines = frame_df(spark, "machines", [
        machine("miner", slot=1, type="Water", product_id=0, period=720000, speed=10000, vein_count=0, veins=[], current_vein_index=0, entity_id=1),
        machine("miner", slot=2, type="Oil", product_id=0, period=600000, speed=10000, vein_count=1, veins=[5], current_vein_index=0, entity_id=2),
        machine("miner", slot=3, type="Vein", product_id=1001, period=1200000, speed=10000, vein_count=6, veins=[6], current_vein_index=0, entity_id=3),
        machine("miner", slot=4, type="Vein", product_id=1001, period=0, speed=10000, vein_count=6, veins=[6], current_vein_index=0, entity_id=4),
    ])
    veins = frame_df(spark, "veins", [{"game_id": "g1", "tick": 3600, "planet_id": 1, "vein_id": 5, "product_id": 1007, "amount": 50000}])
    planets = frame_df(spark, "planets", [planet(water=1000)])
    ctx = context_rows(spark, [game()])
    rates = R.miner_rates(machines, veins, planets, ctx)
    by_slot = rates_by_slot(rates)
    assert by_slot[1] == pytest.approx(50.0)
    assert by_slot[2] == pytest.approx(120.0)
    assert by_slot[3] == pytest.approx(180.0)
    assert by_slot[4] is None
    items = {r["slot"]: r["item_id"] for r in rates.collect()}
    assert items == {1: 1000, 2: 1007, 3: 1001, 4: 1001}
    counts = TT.machine_counts(TT._as_contribution(R.belt_cap(machines, veins, empty(spark, "entities"), planets, ctx), "miner", "produce"))
    assert {r["item_id"]: r["producers"] for r in counts.collect()}[1001] == 2


def test_belt_cap_spares_advanced_vein_miners(spark):
    miners = [
        machine("miner", slot=s, type="Vein", product_id=1001, period=600000, speed=20000, vein_count=20, veins=[1], current_vein_index=0, entity_id=s)
        for s in (1, 2)
    ]
    machines = frame_df(spark, "machines", [{**m, "cursor": 3} for m in miners])
    entities = frame_df(spark, "entities", [{"game_id": "g1", "tick": 3600, "planet_id": 1, "entity_id": 2, "station_id": 4, "miner_id": 9}])
    planets = frame_df(spark, "planets", [planet()])
    capped = R.belt_cap(machines, empty(spark, "veins"), entities, planets, context_rows(spark, [game()]))
    by_slot = {r["slot"]: (r["advanced"], r["rate"]) for r in capped.collect()}
    assert by_slot[1] == (False, 1800.0)
    assert by_slot[2] == (True, pytest.approx(2400.0))


def test_miner_without_item_is_dropped(spark):
    machines = frame_df(spark, "machines", [
        machine("miner", slot=1, type="Vein", product_id=0, period=600000, speed=10000, vein_count=1, veins=[99], current_vein_index=0, entity_id=1),
        machine("miner", slot=2, type="Vein", product_id=0, period=600000, speed=10000, vein_count=1, veins=[5], current_vein_index=3, entity_id=2),
    ])
    product = R.miner_product(machines, empty(spark, "veins"), frame_df(spark, "planets", [planet()]))
    assert product.count() == 0


@pytest.mark.parametrize("force, expected", [(False, [225.0, 112.5, 225.0]), (True, [360.0, 180.0, 360.0])])
def test_assembler_rates(spark, force, expected):
    machines = frame_df(spark, "machines", [machine(
        "assembler", recipe_id=5, time_spend=600000, speed=15000, speed_override=0, force_acc_mode=force,
        requires=[1101, 1102], require_counts=[2, 1], products=[1201], product_counts=[2],
    )])
    rows = R.assembler_rates(machines, context_rows(spark, [game()])).orderBy("direction", "position").collect()
    assert [(r["direction"], r["position"], r["item_id"]) for r in rows] == [("consume", 0, 1101), ("consume", 1, 1102), ("produce", 0, 1201)]
    assert [r["rate"] for r in rows] == pytest.approx(expected)


def test_assembler_short_count_array_gives_null(spark):
    machines = frame_df(spark, "machines", [machine(
        "assembler", recipe_id=5, time_spend=600000, speed=10000, speed_override=0, force_acc_mode=False,
        requires=[1101, 1102], require_counts=[2], products=[1201], product_counts=[1, 9],
    )])
    rows = R.assembler_rates(machines, context_rows(spark, [game()])).collect()
    assert len(rows) == 3
    assert sorted((r["item_id"], r["rate"] is None) for r in rows) == [(1101, False), (1102, True), (1201, False)]


def test_idle_assembler_gives_nothing(spark):
    machines = frame_df(spark, "machines", [machine("assembler", recipe_id=0, time_spend=0, speed=10000, speed_override=0,
                                                    force_acc_mode=False, requires=[], require_counts=[], products=[], product_counts=[])])
    assert R.assembler_rates(machines, context_rows(spark, [game()])).count() == 0


def test_fractionator_ejector_silo(spark):
    machines = frame_df(spark, "machines", [
        {**machine("fractionator", slot=1, fluid_id=1120, product_id=1121, produce_prob=0.01), "cursor": 4},
        {**machine("ejector", slot=2, bullet_id=1501, charge_spend=1200000, cold_spend=600000), "cursor": 4},
        {**machine("silo", slot=3, bullet_id=1503, charge_spend=4800000, cold_spend=2400000), "cursor": 4},
    ])
    frac = R.fractionator_rates(machines).collect()
    assert sorted((r["direction"], r["item_id"]) for r in frac) == [("consume", 1120), ("produce", 1121)]
    assert all(r["rate"] == pytest.approx(18.0) for r in frac)
    assert rates_by_slot(R.ejector_rates(machines)) == {2: pytest.approx(20.0)}
    assert rates_by_slot(R.silo_rates(machines)) == {3: pytest.approx(5.0)}


def test_launcher_with_zero_cycle_has_null_rate(spark):
    machines = frame_df(spark, "machines", [machine("ejector", bullet_id=0, charge_spend=0, cold_spend=0)])
    rows = R.ejector_rates(machines).collect()
    assert [(r["item_id"], r["rate"]) for r in rows] == [(0, None)]


@pytest.mark.parametrize("force, expected", [(False, 25.0), (True, 40.0)])
def test_lab_matrix_rates(spark, force, expected):
    machines = frame_df(spark, "machines", [machine(
        "lab", matrix_mode=True, research_mode=False, force_acc_mode=force, speed=10000, time_spend=1800000, tech_id=0,
        requires=[1001], require_counts=[1], products=[6001], product_counts=[1],
    )])
    rows = R.lab_matrix_rates(machines, context_rows(spark, [game()])).collect()
    assert [r["rate"] for r in rows] == pytest.approx([expected, expected])


@pytest.mark.parametrize("tech_speed", [1, 4])
def test_lab_research_rate_ignores_tech_speed(spark, tech_speed):
    machines = frame_df(spark, "machines", [machine(
        "lab", matrix_mode=False, research_mode=True, force_acc_mode=False, speed=10000, time_spend=0, tech_id=1001,
        requires=[], require_counts=[], products=[], product_counts=[],
    )])
    techs = frame_df(spark, "tech_protos", [{"tech_id": 1001, "name": "t", "pre_techs": [], "items": [6001], "item_points": [20]}])
    states = frame_df(spark, "tech_states", [{"game_id": "g1", "tick": 3600, "tech_id": 1001, "unlocked": False,
                                               "hash_needed": 36000, "level_hash_needed": 36000}])
    rows = R.lab_research_rates(machines, techs, states, context_rows(spark, [game(tech_speed=tech_speed)])).collect()
    assert [r["rate"] for r in rows] == pytest.approx([3.0])


def test_lab_on_unknown_tech_gives_nothing(spark):
    machines = frame_df(spark, "machines", [machine(
        "lab", matrix_mode=False, research_mode=True, force_acc_mode=False, speed=10000, time_spend=0, tech_id=4242,
        requires=[], require_counts=[], products=[], product_counts=[],
    )])
    techs = frame_df(spark, "tech_protos", [{"tech_id": 1001, "name": "t", "pre_techs": [], "items": [6001], "item_points": [20]}])
    states = frame_df(spark, "tech_states", [{"game_id": "g1", "tick": 3600, "tech_id": 4242, "unlocked": False,
                                               "hash_needed": 1, "level_hash_needed": 1}])
    assert R.lab_research_rates(machines, techs, states, context_rows(spark, [game()])).count() == 0


@pytest.mark.parametrize("cost, expected", [(20.0, 45.0), (100.0, 36.0)])
def test_collector_rates(spark, cost, expected):
    machines = frame_df(spark, "machines", [machine("station", is_collector=True, collection_ids=[1120], collection_per_tick=[0.01])])
    planets = frame_df(spark, "planets", [planet(heat=100.0, cost=cost)])
    rows = R.collector_rates(machines, planets, context_rows(spark, [game(scale=1.2)])).collect()
    assert [r["rate"] for r in rows] == pytest.approx([expected])


def test_generators(spark):
    machines = frame_df(spark, "machines", [
        {**machine("generator", slot=1, fuel_id=1006, fuel_heat=2700000, use_fuel_per_tick=45000, product_id=0,
                   product_heat=0, capacity_current_tick=0, catalyst_id=0), "cursor": 4},
        {**machine("generator", slot=2, fuel_id=0, fuel_heat=0, use_fuel_per_tick=0, product_id=1208,
                   product_heat=1200000000, capacity_current_tick=2000000, catalyst_id=1209), "cursor": 4},
        {**machine("generator", slot=3, fuel_id=0, fuel_heat=0, use_fuel_per_tick=0, product_id=0,
                   product_heat=0, capacity_current_tick=0, catalyst_id=0), "cursor": 4},
    ])
    assert rates_by_slot(R.generator_fuel_rates(machines)) == {1: pytest.approx(60.0)}
    assert rates_by_slot(R.generator_product_rates(machines)) == {2: pytest.approx(6.0)}
    catalyst = R.generator_catalyst_rates(machines)
    assert rates_by_slot(catalyst) == {2: pytest.approx(0.1)}
    totals = TT.totals(TT._as_contribution(catalyst, "generator", "consume")).collect()
    assert [(r["consumption_theoretical"], r["consumers"]) for r in totals] == [(0, 1)]


def test_rounding_is_half_to_even_before_summing(spark):
    df = spark.createDataFrame([(112.5,), (113.5,), (-0.5,), (None,)], "rate double")
    assert [r[0] for r in df.select(round_rate("rate")).collect()] == [112, 114, 0, None]
    rows = [("g", 1, 1, "assembler", s, 7, "produce", 112.5) for s in (1, 2)]
    contributions = spark.createDataFrame(rows, "game_id string, tick bigint, planet_id int, kind string, slot int, item_id int, direction string, rate double")
    total = TT.capacity_totals(contributions).collect()[0]
    assert total["production_theoretical"] == 224
    assert total["consumption_theoretical"] == 0
