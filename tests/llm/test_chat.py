"""Speakers of transcripts.  All chat turns here are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from millwright.functions import segments
from millwright.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
ROLE = {"system": 5, "user": 20, "assistant": 150}


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(("karu", "loden", "mispo", "terla", "ansing")) + ("\n" if i % 12 == 11 else "") for i in range(n))


def speaker(i: int, t: int) -> str:
    return "system" if t == 0 and i % 3 == 0 else ("user", "assistant")[(t + (i % 3 == 0)) % 2]


@pytest.fixture(scope="module")
def known_turns():
    """Conversations whose turns name their speaker, but for one in four."""
    return [(i, t, None if (i + t) % 4 == 0 else speaker(i, t).upper(), prose(i * 50 + t, ROLE[speaker(i, t)])) for i in range(40) for t in range(9)]


def test_speakers_of_unmarked_turns(spark, known_turns, monkeypatch):
    frame = spark.createDataFrame([*known_turns, (None, None, None, None), (99, 0, None, "Human: hello there"), (99, 1, "bot", "Hi")], SCHEMA)
    found = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.format_turns(frame).collect()}
    assert len(found) == len(known_turns) + 3 and found[99, 0] == ("user", "hello there") and found[99, 1] == ("assistant", "Hi")
    assert found[None, None][1] == ""
    assert sum(found[i, t][0] == speaker(i, t) for i in range(40) for t in range(9)) > 350
    # The same, with conversations cut into many ranges and read in small batches.
    plain = segments.segment_rows
    monkeypatch.setattr(chat, "segment_rows", lambda df, key, order: plain(df, key, order, segments=23))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        assert {(r.conv_id, r.turn): (r.role, r.text) for r in chat.format_turns(frame).collect()} == found
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_texts_that_hold_several_turns(spark, known_turns):
    rows = {
        100: (None, "User: hi\nAssistant: hello\nthere\nUser: bye", [("user", "hi"), ("assistant", "hello\nthere"), ("user", "bye")]),
        101: ("user", "User: hi\nAssistant: hello\nUser: bye", [("user", "hi"), ("assistant", "hello"), ("user", "bye")]),
        102: ("assistant", "Model: X200 is broken", [("assistant", "Model: X200 is broken")]),
        103: ("user", "Model: X200 is broken\nCustomer: Smith", [("user", "Model: X200 is broken\nCustomer: Smith")]),
        104: ("tool", "User: 17\n", [("tool", "User: 17\n")]),
        105: (None, "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>\n", [("system", "Be brief."), ("user", "Why?")]),
        106: (None, "\n\n### Human: one\n\ntwo\n### Assistant: three", [("user", "one\n\ntwo"), ("assistant", "three")]),
        107: ("user", None, [("user", "")]),
        108: ("user", "", [("user", "")]),
    }
    frame = spark.createDataFrame([*known_turns, *((i, 0, role, text) for i, (role, text, _) in rows.items())], SCHEMA)
    found: dict = {}
    for r in chat.format_turns(frame).where("conv_id >= 100").orderBy("conv_id", "turn", "part").collect():
        assert r.rendered == f"<|{r.role}|>\n{r.text.strip(' ')}\n"
        found.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found == {i: turns for i, (_, _, turns) in rows.items()}


def test_border_speakers_are_on_the_best_path():
    """Against all paths through random scores, for conversations that span ranges."""
    r = np.random.default_rng(5)
    chains = [[7], [7], [7, 8], [8, 9], [10]]
    ranges = [(s, [(c, r.normal(size=(5, 4))) for c in runs]) for s, runs in enumerate(chains)]
    found = chat.border_speakers(ranges)
    for chain in (7, 8, 9, 10):
        runs = [(s, scores) for s, parts in ranges for c, scores in parts if c == chain]
        total = lambda path: sum(scores[b, e] for (_, scores), b, e in zip(runs, (4, *path), path))
        best = max(itertools.product(range(4), repeat=len(runs)), key=total)
        for (s, _), before, end in zip(runs, (4, *best), best):
            assert chains[s][0] != chain or found[s][0] == before
            assert chains[s][-1] != chain or found[s][1] == end
