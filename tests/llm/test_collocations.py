"""Collocations against plain counts, on text made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millwright.llm import collocations


def expected(rows, least, top):
    words_of, counts = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words_of[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang in words_of:
        found = {k[1:]: a for k, a in counts.items() if k[0] == lang and a >= least and len(k) > 2}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= found[p[i:j]]}
        rated = []
        for p, a in found.items():
            if p not in inside:
                cuts = [(1000 * a * words_of[lang] // (counts[lang, *p[:k]] * counts[lang, *p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rated.append((-score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rated)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words_of[lang], -score))
    return sorted(out)


def rows():
    r = random.Random(6)
    words, marks = ["new", "York", "new york", "of", "the", "Ölrad", "a'b", " x", "zeit"], [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!?"]
    texts = ["".join(r.choice(words) + r.choice(marks) for _ in range(r.randrange(60))) for _ in range(120)]
    texts += ["", None, " ,. ", "the the the the the the the the", "end of all things " * 3000, "end", "Of", "one two three four five six. " * 9]
    return [(t, (None, "en", "de", "", "und")[i % 5]) for i, t in enumerate(texts)] * 2


@pytest.mark.parametrize("least, top, run", [(3, 25, 50), (8, 2000, 1 << 22)])
def test_collocations_match_plain_counts(spark, monkeypatch, least, top, run):
    monkeypatch.setattr(collocations, "RUN_CHARS", run)
    docs = spark.createDataFrame([(*r, 1, "") for r in rows()], "text string, lang string, n int, phrase string").repartition(3)
    found = collocations.collocations(docs, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == expected(rows(), least, top)


def test_equal_fingerprints_keep_phrases_apart(spark, monkeypatch):
    """With nearly every fingerprint in the filter, rare phrases reach the last count and are dropped there."""
    monkeypatch.setattr(collocations, "contains", lambda known, fingerprints: fingerprints == fingerprints)
    docs = spark.createDataFrame(rows(), "text string, lang string").coalesce(1)
    texts = docs.select("lang", "text").na.fill({"lang": "und", "text": ""})
    found = collocations.count_frequent_phrases(texts, least=8).where("length = 5").count()
    monkeypatch.undo()
    assert found == collocations.count_frequent_phrases(texts, least=8).where("length = 5").count() > 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(3 * 10**11 + 7, 10**13 + 1, 4 * 10**11 + 3, 10**12 + 9), (100, 10**13, 100, 100), (1, 7, 2, 3)]
    frame = spark.createDataFrame(rows, "a long, n long, l long, r long")
    found = frame.select(collocations.cut_score(*(F.col(c) for c in "anlr"))).collect()
    assert [r[0] for r in found] == [1000 * a * n // (left * right) for a, n, left, right in rows]


def test_no_text_gives_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations.collocations(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).count() == 0
