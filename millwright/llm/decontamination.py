"""Benchmark decontamination by Wu-Manber multi-pattern search.

The patterns are all runs of ten words of the benchmark's items.  The search
looks at one block of bytes at the end of the shortest pattern's length.  A shift
table says how far the next possible occurrence lies ahead of that block, so
most positions are never looked at.  Where the shift is 0, the patterns that
end their prefix with the block are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.words import LETTERS, LOWER
from millwright.sources.tables import read_table

WINDOW = 10
# Item text that one set of search tables holds; more items make more sets, searched in turn.
BLOCK_BYTES = 1 << 20

# Lower case for letters, and a space for every byte that isn't part of a word.
_TO_WORDS = bytes(int(LOWER[b]) if LETTERS[LOWER[b]] else 0x20 for b in range(256))

FOUND = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<first: bigint, last: bigint>>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class Patterns:
    """Search tables for patterns of at least ``len(shortest)`` bytes, with a space at either end."""

    def __init__(self, patterns: dict[bytes, tuple[int, frozenset[str]]]):
        self.patterns = patterns
        self.least = least = min(map(len, patterns))
        self.block = block = min(8, (least + 1) // 2)
        self.shift: dict[bytes, int] = {}
        self.ending: dict[bytes, list[bytes]] = defaultdict(list)
        for p in patterns:
            for end in range(block, least + 1):
                part = p[end - block : end]
                self.shift[part] = min(self.shift.get(part, least), least - end)
            self.ending[p[least - block : least]].append(p)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """``(position, pattern)`` of every occurrence in ``text``, by position."""
        least, block, shift = self.least, self.block, self.shift.get
        at, end, far = least, len(text), least - block + 1
        while at <= end:
            step = shift(text[at - block : at], far)
            if step:
                at += step
                continue
            for p in self.ending[text[at - block : at]]:
                if text.startswith(p, at - least):
                    yield at - least, p
            at += 1


def search_tables(items: list[tuple[str, bytes]], window: int) -> list[Patterns]:
    """Tables for all windows of the items; short patterns get their own, so they don't shorten the others' steps."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = words[i : i + window]
            found.setdefault(b" " + b" ".join(run) + b" ", (len(run), set()))[1].add(item)
    by_size: dict[int, dict] = defaultdict(dict)
    for p, (n, names) in found.items():
        by_size[min(6, len(p).bit_length())][p] = (n, frozenset(names))
    return [Patterns(group) for group in by_size.values()]


def search_text(text: bytes, tables: list[Patterns]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, the merged runs of words that lie in an occurrence, and the items found."""
    words = words_of(text)
    line = b" " + b" ".join(words) + b" "
    spans, names = [], set()
    for table in tables:
        seen, word = 0, 0
        for at, p in table.occurrences(line):
            word, seen = word + line.count(b" ", seen, at), at
            n, items = table.patterns[p]
            spans.append((word, word + n))
            names |= items
    return len(words), merge_spans(spans), names


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_items(
    items: DataFrame, text: Column, item_key: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> Column:
    """A column that lists the benchmark items whose passages occur in ``text``.

    Its fields are ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (their
    keys as text, sorted) and ``spans`` (merged runs of hit words, end exclusive).  A
    passage is ``window`` consecutive words of an item, or all words of a shorter one.
    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters.  Null
    and empty texts have no words.  An item without words is never found; one
    without a key is found and listed as an empty key.

    ``items`` is a test set, whose size doesn't depend on the corpus.  It travels to the
    executors in blocks of at most about a megabyte, and a task holds the search tables
    of one block at a time.
    """
    context = items.sparkSession.sparkContext
    rows = items.select(F.coalesce(F.col(f"`{item_key}`").cast("string"), F.lit("")), F.col(f"`{item_text}`")).where(F.col(f"`{item_text}`").isNotNull())
    blocks, block, size = [], [], 0
    for key, passage in rows.toLocalIterator():
        block.append((key, passage.encode()))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            blocks.append(context.broadcast(block))
            block, size = [], 0
    blocks.append(context.broadcast(block))

    @F.arrow_udf(FOUND)
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first = search_tables(blocks[0].value, window)
        for column in texts:
            column = [x or b"" for x in column.cast(pa.binary()).to_pylist()]
            results = [search_text(x, first) for x in column]
            for block in blocks[1:]:
                tables = search_tables(block.value, window)
                more = [search_text(x, tables) for x in column]
                results = [(n, merge_spans(a + b), x | y) for (n, a, x), (_, b, y) in zip(results, more)]
            yield pa.array(
                [
                    {"n_words": n, "n_hit": sum(b - a for a, b in spans), "items": sorted(names), "spans": [{"first": a, "last": b} for a, b in spans]}
                    for n, spans, names in results
                ],
                pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))]),
            )

    return found.asNondeterministic()(text)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage occurs; columns unchanged.

    Null and empty texts hold no passage and stay.  Repeated rows stay or go together.
    """
    inner = docs.select(F.struct("*").alias("document"), find_items(items, F.col(f"`{text}`"), **settings).alias("found"))
    return inner.where("found.n_hit = 0").select("document.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words are copied from which benchmark items."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = docs.select("doc_id", find_items(items, F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
