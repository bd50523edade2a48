"""The filter audit against counts by hand, on small rows made up for these tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from millwright.llm import filter_audit


def texts():
    r = random.Random(4)
    words = ["milk", "road", "tree", "Sun", "ÄRA", "a&b", "ox"]
    start = " ".join(r.choices(words[:3], k=300))
    found = ["", None, " \n\t", "one", "ONE", start, start + " x", start + " y", start[:-1], start]
    found += [" ".join(r.choices(words, k=n)) for n in (5, 199, 200, 201, 500) for _ in range(3)]
    found += [" ".join(f"w{r.randrange(n)}" for _ in range(n)) for n in (250, 400, 400)]
    return found + found[5:12] + ["very long " * 30_000, start]


def expected(rows, labels):
    """Every order applied to all rows, one filter after the other."""
    keys = {}
    for key, text, _ in rows:
        keys.setdefault(text or "", set()).add(key)
    failing = {}
    for i, (key, text, _) in enumerate(rows):
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        smaller = any(k is not None and (key is None or k < key) for k in keys[t])
        checks = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t), "D": bool(re.search(r"[#$%&*|]", t)), "E": smaller}
        failing[i] = {f for f, bad in checks.items() if bad}
    out = {}
    for part in {lang or "" for _, _, lang in rows}:
        mine = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failing[i]}
                late = sum(1 for i in mine if i not in left and f in failing[i])
                left -= gone
                removed_by[f] += len(gone)
                lost = [sum(labels.get(rows[i][0], (0, 0))[j] == 1 for i in gone) for j in (0, 1)]
                out[part, "".join(order), step] = (len(left), len(gone), late, sum(failing[i] == {f} for i in mine), *lost)
        for (p, order, step), row in list(out.items()):
            if p == part:
                out[p, order, step] = (*row[:6], removed_by[order[step - 1]])
    return out


@pytest.mark.parametrize("trie_bytes", [1, 1 << 25])
def test_all_orders_match_filters_applied_one_by_one(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", trie_bytes)
    rows = [(i * 7 % 41, t, (None, "en", "de", "")[i % 4]) for i, t in enumerate(texts())]
    rows += [rows[5], (None, rows[5][1], "en"), (None, "only without a key", "en"), (None, "only without a key", "en")]
    labels = {k: (i % 2, i % 3 == 0) for i, (k, _, _) in enumerate(rows[:30]) if i % 5}
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, key string, n int").repartition(5)
    marks = spark.createDataFrame([(k, int(q), int(t)) for k, (q, t) in labels.items()] + [(999, 1, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, marks).collect()
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in found} == expected(rows, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0


def test_trie_keeps_the_smallest_entry_of_each_text():
    r = random.Random(3)
    rows = [("".join(r.choices("ab", k=r.randrange(9))).encode(), i) for i in range(400)]
    r.shuffle(rows)
    root, best = filter_audit.Node(), {}
    for text, i in rows:
        filter_audit.insert(root, text, (False, i, text))
        best[text] = min(i, best.get(text, i))
    assert sorted((text, i) for _, i, text in filter_audit.entries(root)) == sorted(best.items())
