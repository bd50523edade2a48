"""Shortage tracing, the build log and the ore forecast on hand-built frames."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from builders import context_rows, frame_df, game, machine, planet
from millwright.operators.bottlenecks import bottleneck_trace, shortest_reach
from millwright.operators.build_log import build_log, timeline
from millwright.operators.ore import ore_depletion

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def crafter(slot, products, requires, planet_id=1, game_id="g1", recipe_id=5):
    return machine("assembler", slot, game=game_id, planet=planet_id, recipe_id=recipe_id, products=products, product_counts=[1] * len(products),
                   requires=requires, require_counts=[1] * len(requires))


def plain_distances(needs, start):
    found, edge, distance = {}, {start}, 0
    while edge:
        distance += 1
        edge = {n for i in edge for n in needs[i]} - set(found) - {start}
        found |= dict.fromkeys(edge, distance)
    return found


def test_shortages_are_traced_through_loops_and_long_chains(spark):
    recipes = [([i], [i + 1]) for i in range(1, 13)]  # A chain of 12 recipes.
    recipes += [([13, 20], [1, 13]), ([5], [9, None]), ([30], [31]), ([31], [30])]  # Loops, a shortcut and a pair that needs itself.
    rows = [crafter(i, p, r, planet_id=i % 3) for i, (p, r) in enumerate(recipes * 2, 1)] + [crafter(99, [2], [40], recipe_id=0)]
    short = {1: 5, 4: 2, 9: 7, 13: 1, 30: 3, 31: 4, 40: 8}
    totals = [("g1", 3600, p, item, 0 if p else 10, d if p else 10) for item, d in short.items() for p in (0, 1)]
    totals += [("g1", 3600, 1, 2, 9, 9), ("g1", 3600, 1, 3, 9, 1), ("g2", 3600, 1, 1, 0, 5), ("g2", 3600, 1, 2, 0, 5)]
    frame = spark.createDataFrame(totals, "game_id string, tick long, planet_id int, item_id int, production_theoretical long, consumption_theoretical long")
    needs = defaultdict(set)
    for products, requires in recipes:
        for p in products:
            needs[p] |= {r for r in requires if r}
    expected = {("g1", i, c, n, short[i], short[c]) for i in short for c, n in plain_distances(needs, i).items() if c in short}
    assert ("g1", 1, 13, 9, 5, 1) in expected and ("g1", 30, 31, 1, 3, 4) in expected
    assert set(map(tuple, bottleneck_trace(frame, frame_df(spark, "machines", rows)).collect())) == expected


def test_nothing_is_reached_without_links(spark):
    needs = spark.createDataFrame([], "game_id string, item_id int, needs_id int")
    starts = spark.createDataFrame([("g1", 1)], "game_id string, item_id int")
    assert shortest_reach(needs, starts).count() == 0


def test_long_chains_take_no_more_jobs_than_short_ones(spark):
    def jobs(length):
        needs = spark.createDataFrame([("g1", i, i + 1) for i in range(length)], "game_id string, item_id int, needs_id int")
        spark.sparkContext.setJobGroup(f"chain of {length}", "")
        try:
            assert shortest_reach(needs, needs.filter("item_id = 0").select("game_id", "item_id")).count() == length
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain of {length}"))

    assert jobs(12) == jobs(2)


def captured(order):
    """Frames of one game, in the order in which they were captured."""
    return [game(tick=t, captured_at=START + dt.timedelta(seconds=i)) for i, t in enumerate(order)]


def test_reloads_leave_a_single_timeline(spark):
    # The second reload lies within the first: 300 to 500 are undone, then 250 and 280, then 270.
    order = [100, 200, 300, 400, 500, 220, 250, 280, 240, 270, 260, 600]
    for segments in (1, 4):
        found = timeline(frame_df(spark, "games", captured(order) * 2), segments).orderBy("tick").collect()
        assert [r.tick for r in found] == [100, 200, 220, 240, 260, 600]
        assert [(r.previous_tick, r.next_tick) for r in found] == [(None, 200), (100, 220), (200, 240), (220, 260), (240, 600), (260, None)]


def test_built_and_removed_machines_add_up(spark):
    r = random.Random(2)
    order = [100, 200, 300, 400, 220, 250, 230, 500, 700]
    kept = [100, 200, 220, 230, 500, 700]
    live = {t: {(p, k, s) for p in (1, 2) for k in ("lab", "silo") for s in range(1, 9) if r.random() < 0.6} for t in order}
    live[230] = {m for m in live[230] if m[0] == 1}  # Planet 2 has no machines in this frame.
    rows = [machine(k, s, tick=t, planet=p) for t, found in live.items() for p, k, s in found]
    rows += [machine("lab", 20, tick=200, machine_id=3), machine("lab", 21, tick=200, cursor=5)]  # Recycled and stale slots.
    found = build_log(frame_df(spark, "games", captured(order)), frame_df(spark, "machines", rows), 3).collect()
    expected = {}
    for before, now in zip(kept, kept[1:]):
        built, removed = (Counter((p, k) for p, k, _ in a - b) for a, b in ((live[now], live[before]), (live[before], live[now])))
        expected |= {(now, p, k): (before, built[p, k], removed[p, k]) for p, k in built | removed}
    assert {(x.tick, x.planet_id, x.kind): (x.previous_tick, x.built, x.removed) for x in found} == expected
    assert len(live[100]) + sum(x.built - x.removed for x in found) == len(live[700])


def test_ore_within_reach(spark):
    def miner(slot, veins, kind="Vein", product=0, period=600_000):
        return machine("miner", slot, type=kind, product_id=product, period=period, speed=10_000, vein_count=len(veins), veins=veins, current_vein_index=0, entity_id=slot)

    # Vein 2 is listed twice, vein 9 is missing; vein 5 is exhausted; the oil miner's vein is no ore of vein miners.
    machines = [miner(1, [1, 2]), miner(2, [2, 9, 2]), miner(3, [4], "Oil"), miner(4, [3], product=1002), miner(5, [1], period=0)]
    veins = [(1, 1001, 500), (2, 1001, 300), (3, 1003, 40), (4, 1007, 9), (5, 0, 0), (6, 1001, 1000)]
    veins = [{"game_id": "g1", "tick": 3600, "planet_id": 1, "vein_id": v, "product_id": p, "amount": a} for v, p, a in veins]
    found = ore_depletion(
        frame_df(spark, "machines", machines), frame_df(spark, "veins", veins), frame_df(spark, "entities", []),
        frame_df(spark, "planets", [planet()]), context_rows(spark, [game()]),
    )
    # One vein gives 60 a minute at this speed: miner 1 digs two, miner 2 three.
    assert {r.item_id: (r.remaining, r.tapped, round(r.rate, 6), r.minutes_left and round(r.minutes_left, 6)) for r in found.collect()} == {
        1001: (1800, 800, 300.0, 2.666667), 1003: (40, 40, 0.0, None), 1007: (9, 0, 0.0, None),
    }
