"""The jobs over whole document tables against plain Python, every column included,
on the smallest data folder and on the folder of odd rows (nulls, repeated rows)."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from conftest import data_root
from millwright.llm import decontamination, mixing, rules, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASSIGNED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    return str(data_root() / request.param)


def rows_of(spark, data_dir, table):
    return spark.read.parquet(f"{data_dir}/{table}.parquet").collect()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def assert_same_rows(df, columns, expected):
    found = Counter(tuple(r) for r in df.select(*columns).collect())
    assert found == Counter(expected)


def test_secrets(spark, data_dir):
    def base(text):
        found = [(*m.span(), 0, "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
        found += [(*m.span(), 1, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(*m.span(), 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        return [(kind, f"{kind}:{a}:{b}") for a, b, _, kind in sorted(found, key=lambda s: (s[0], s[2]))]

    expected = {}
    plain = []
    for row in rows_of(spark, data_dir, "documents"):
        spans = base(row.text or "")
        n = Counter(kind for kind, _ in spans)
        plain.append((row.doc_id, n["assign"], n["access"], n["hex"], digest(",".join(s for _, s in spans))))
        expected.setdefault(plain[-1], []).append({s for _, s in spans})
    found = secrets.document_secrets(spark, data_dir)
    columns = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"]
    assert [t for _, t in found.select(columns).dtypes] == ["bigint"] * 4 + ["string"]
    found = found.collect()
    assert Counter(tuple(r[c] for c in columns) for r in found) == Counter(plain)
    for row in found:
        assert any(spans <= set(row.spans.split(",")) for spans in expected[tuple(row[c] for c in columns)])


def test_quality(spark, data_dir):
    def measures(text):
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    expected = [(r.doc_id, *measures(r.text or "")) for r in rows_of(spark, data_dir, "documents")]
    found = rules.document_quality(spark, data_dir)
    assert_same_rows(found, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], expected)
    assert found.where("base_failed and kept or kept is null").count() == 0


def test_contamination(spark, data_dir):
    windows = {}
    for item in rows_of(spark, data_dir, "benchmark"):
        words = PLAIN_WORD.findall(lower(item.text or ""))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set()).add(item.item_id)

    expected = []
    for row in rows_of(spark, data_dir, "documents"):
        words, hit, items = PLAIN_WORD.findall(lower(row.text or "")), set(), set()
        for size, known in windows.items():
            for i in range(len(words) - size + 1):
                if found := known.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        names = sorted("" if i is None else str(i) for i in items)
        expected.append((row.doc_id, len(words), len(hit), len(names), digest(",".join(names)), bool(hit)))
    found = decontamination.contaminated_documents(spark, data_dir)
    assert_same_rows(found, ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"], expected)


def test_source_mix(spark, data_dir):
    rows = [(r.doc_id, r.source, len(WORD.findall(r.text or ""))) for r in rows_of(spark, data_dir, "documents")]
    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    whole = {s: sum(n for _, t, n in rows if t == s) for s in sources}
    # Sources above twice their size give what they have; the others share the rest again.
    target, left, free = {}, 1.5 * sum(whole.values()), set(sources)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > 2 * whole[s]}
        target |= {s: 2.0 * whole[s] for s in full} or {s: unit * weight[s] for s in free}
        left -= sum(target[s] for s in full)
        free = free - full if full else set()

    found = mixing.source_mix(spark, data_dir).collect()
    assert Counter((r.doc_id, r.size, r.source_size, round(r.target, 3)) for r in found) == Counter(
        (i, n, whole[s], round(target[s], 3)) for i, s, n in rows
    )
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    longest = max(n for _, _, n in rows)
    for size, goal in {(whole[s], round(target[s], 3)) for s in sources}:
        alike = sum((whole[s], round(target[s], 3)) == (size, goal) for s in sources)
        taken = sum(r.taken for r in found if (r.source_size, round(r.target, 3)) == (size, goal))
        assert abs(taken - alike * goal) <= alike * longest
