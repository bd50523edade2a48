"""Bonus tech tiers, the per-frame bonus index and the prerequisite graph."""

from __future__ import annotations

import pytest

from builders import frame_df, game
from millwright.operators import research as RS

PATTERN = "增产剂"


def techs(spark, rows):
    return frame_df(spark, "tech_protos", [
        {"tech_id": t, "name": name, "pre_techs": pre, "items": [6001], "item_points": [10]} for t, name, pre in rows
    ])


def chain(spark):
    # Three bonus techs, each requiring the previous one, plus an unrelated tech.
    return techs(spark, [(1, f"{PATTERN} I", []), (2, f"{PATTERN} II", [1]), (3, f"{PATTERN} III", [2]), (9, "Other", [3])])


def test_tiers_follow_prerequisites_not_ids(spark):
    shuffled = techs(spark, [(30, f"{PATTERN} a", []), (10, f"{PATTERN} b", [20]), (20, f"{PATTERN} c", [30])])
    tiers = {r["tier"]: r["tech_id"] for r in RS.rank_tech_tiers(shuffled).collect()}
    assert tiers == {3: 10, 2: 20, 1: 30}
    tiers = {r["tier"]: r["tech_id"] for r in RS.rank_tech_tiers(chain(spark)).collect()}
    assert tiers == {3: 3, 2: 2, 1: 1}


def test_fewer_than_three_matches(spark):
    two = techs(spark, [(1, f"{PATTERN} I", []), (2, f"{PATTERN} II", [1])])
    ranked = RS.rank_tech_tiers(two).collect()
    assert sorted((r["tier"], r["tech_id"]) for r in ranked) == [(2, 1), (3, 2)]
    games = frame_df(spark, "games", [game()])
    states = frame_df(spark, "tech_states", [])
    rows = RS.highest_unlocked_tier(games, states, RS.tier_techs(RS.rank_tech_tiers(two))).collect()
    assert [r["bonus_index"] for r in rows] == [0]


@pytest.mark.parametrize("unlocked, expected", [((), 0), ((1,), 1), ((1, 2), 2), ((3,), 4)])
def test_highest_unlocked_tier(spark, unlocked, expected):
    tiers = RS.tier_techs(RS.rank_tech_tiers(chain(spark)))
    games = frame_df(spark, "games", [game(), game()])  # the frame is logged twice
    states = frame_df(spark, "tech_states", [
        {"game_id": "g1", "tick": 3600, "tech_id": t, "unlocked": t in unlocked, "hash_needed": 0, "level_hash_needed": 0}
        for t in (1, 2, 3)
    ])
    rows = RS.highest_unlocked_tier(games, states, tiers).collect()
    assert [r["bonus_index"] for r in rows] == [expected]


def test_substring_match_is_exact(spark):
    df = techs(spark, [(1, f"x{PATTERN}y", []), (2, "增产", []), (3, f"{PATTERN}", [])])
    assert sorted(r["tech_id"] for r in RS.match_techs(df).collect()) == [1, 3]


def test_depth_and_closure(spark):
    # A diamond: 4 needs 2 and 3, both need 1; 3 also needs 2.  7 lists an unknown id.
    df = techs(spark, [(1, "a", []), (2, "b", [1]), (3, "c", [1, 2]), (4, "d", [2, 3]), (7, "e", [99])])
    depth = {r["tech_id"]: (r["depth"], r["ancestors"]) for r in RS.tech_prerequisite_depth(df).collect()}
    assert depth == {1: (0, 0), 2: (1, 1), 3: (2, 2), 4: (3, 3), 7: (0, 0)}
    closure = {(r["tech_id"], r["prerequisite_id"]): r["distance"] for r in RS.tech_prerequisite_closure(df).collect()}
    assert closure == {(2, 1): 1, (3, 1): 1, (3, 2): 1, (4, 2): 1, (4, 3): 1, (4, 1): 2}


def test_tiers_need_few_jobs_and_reject_loops(spark):
    """Links against the order of the ids; a tech outside the pattern doesn't lengthen a chain."""
    rows = [(7, f"{PATTERN} a", [7, 3]), (3, f"{PATTERN} b", [5, 99, 1]), (5, f"{PATTERN} c", [8]), (8, "Other", [2]), (2, f"{PATTERN} d", [])]
    catalogue, tracker = techs(spark, rows).cache(), spark.sparkContext.statusTracker()
    catalogue.count()
    spark.sparkContext.setJobGroup("tiers", "rank the tiers")
    tiers = [tuple(r) for r in RS.rank_tech_tiers(catalogue).orderBy("tier").collect()]
    jobs = tracker.getJobIdsForGroup("tiers")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tiers == [(1, 2, 0), (2, 3, 1), (3, 7, 2)] and len(jobs) <= 3
    loop = techs(spark, [(1, f"{PATTERN} a", [2]), (2, f"{PATTERN} b", [1]), (3, f"{PATTERN} c", [])])
    with pytest.raises(Exception, match="form a cycle"):
        RS.rank_tech_tiers(loop).collect()
    assert RS.rank_tech_tiers(techs(spark, [(1, "Other", [])])).collect() == []
