"""The byte model against a context tree in plain Python."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

from millwright.llm.language_model import DEPTH, score_texts


def plain_scores(training: list[str], texts: list[str]) -> list[float]:
    """log10 probability of each text by context-tree weighting, one tree for each binary choice."""

    def choices(text: str):
        words, before = text.lower().encode().split(), b""
        for word in [*words, None]:
            past = bytes(DEPTH) + before + b" "
            for byte in b"\n" if word is None else word + b" ":
                code = 1
                for i in range(7, -1, -1):
                    yield code, past[-DEPTH:], byte >> i & 1
                    code = code << 1 | (byte >> i & 1)
                past += bytes([byte])
            before = word

    counts = defaultdict(lambda: [0, 0])
    for text in training:
        for code, past, bit in choices(text):
            for depth in range(DEPTH + 1):
                counts[code, past[DEPTH - depth :]][bit] += 1
    below = defaultdict(list)
    for code, past in counts:
        if past:
            below[code, past[1:]].append((code, past))
    estimate = lambda c: math.lgamma(c[0] + 0.5) + math.lgamma(c[1] + 0.5) - math.lgamma(sum(c) + 1) - math.log(math.pi)
    total = {}
    for node in sorted(counts, key=lambda node: -len(node[1])):
        own = estimate(counts[node])
        if len(node[1]) == DEPTH:
            total[node] = own
        else:
            deeper = sum(total[n] for n in below[node])
            total[node] = max(own, deeper) + math.log1p(math.exp(-abs(own - deeper))) - math.log(2)

    def chance(code: int, past: bytes) -> float:
        """The probability of a 1, from the shortest context to the longest."""
        known, left, one = 0.0, 1.0, 0.5
        for depth in range(DEPTH + 1):
            node = code, past[DEPTH - depth :]
            if node not in counts:
                break
            zeros, ones = counts[node]
            here = (ones + 0.5) / (zeros + ones + 1)
            share = 1.0 if depth == DEPTH else math.exp(estimate(counts[node]) - math.log(2) - total[node])
            one = known + left * here
            known, left = known + left * share * here, left * (1 - share)
        return one

    return [sum(math.log10(chance(c, p) if bit else 1 - chance(c, p)) for c, p, bit in choices(text)) for text in texts]


def test_scores_match_a_plain_context_tree(spark):
    training = ["The green door opened", "the green door closed", "a door opened slowly", "", "of a green thing"] * 2
    texts = ["the green door", "door green the", "", "unheard Words ünd a", *training]
    rows = [(None, t) for t in training] + [(i, t) for i, t in zip(held_out(), texts)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for row, expected in zip(found, plain_scores(training, texts)):
        assert math.isclose(row.score, expected, rel_tol=1e-6)
    assert found[0].score > found[1].score + 1


def held_out():
    """Keys that the model doesn't learn from."""
    return (i for i in range(10_000) if zlib.crc32(str(i).encode()) % 10 == 0)
