"""What each quality filter removes, in every order in which the filters can run.

Filters overlap: what one removes depends on which ran before it.  The audit finds
once, for each document, which filters it fails, and derives the counts of all
orders from the number of documents that fail each set of filters.

Whether a text is a copy is decided on whole texts: texts are range-partitioned by a
prefix that grows where many texts share it, and each task inserts its texts into
compressed tries whose terminals hold the smallest key.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from millwright.session import stored
from millwright.sources.tables import read_table

UPPER = bytes(range(0x41, 0x5B))
SYMBOLS = b"#$%&*|"

# A text fails a filter when its condition holds for the text and its words, both as bytes.
FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * (len(text) - len(text.translate(None, UPPER))) > 3 * len(text.decode()),
    "D": lambda text, words: len(text) > len(text.translate(None, SYMBOLS)),
}
# The filter of copies: the same text stands under a smaller key.
COPIES = "E"

# Bytes of text for one task, and for the tries that it holds at once.
TASK_BYTES = 128 << 20
TRIE_BYTES = 32 << 20
# Prefixes start with so many characters and grow by this factor where too many texts share one.
PREFIX, GROWTH = 32, 8


class Node:
    """A node of a compressed trie: edges by their first byte, and the smallest entry of the text that ends here."""

    __slots__ = ("edges", "first")

    def __init__(self, first=None):
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.first = first


def insert(root: Node, text: bytes, entry: tuple) -> None:
    """Add a text; where it ends, the smaller of its entry and the one already there stays."""
    node, at = root, 0
    while at < len(text):
        label, child = node.edges.get(text[at], (None, None))
        if label is None:
            node.edges[text[at]] = text[at:], Node(entry)
            return
        if not text.startswith(label, at):
            # The edge splits where the text leaves it.
            same = bisect_left(range(len(label)), True, key=lambda n: text[at : at + n + 1] != label[: n + 1])
            fork = Node()
            fork.edges[label[same]] = label[same:], child
            node.edges[text[at]] = label[:same], fork
            label, child = label[:same], fork
        node, at = child, at + len(label)
    node.first = entry if node.first is None else min(node.first, entry)


def entries(root: Node) -> Iterator[tuple]:
    """The smallest entry of every text in the trie."""
    nodes = [root]
    while nodes:
        node = nodes.pop()
        if node.first is not None:
            yield node.first
        nodes.extend(child for _, child in node.edges.values())


def _failing(filters: dict) -> Callable[[pa.Array], pa.Array]:
    def failing(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()).to_pylist():
            words = text.split()  # Of bytes, this splits at the space and the control characters 9 to 13.
            out.append("".join(name for name, fails in filters.items() if fails(text, words)))
        return pa.array(out, pa.string())

    return failing


def _one_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch without repeated texts; the row with the smallest key stays."""
    for batch in batches:
        chosen = {}
        for row, (key, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
            entry = (key is None, key, row)
            chosen[text] = min(entry, chosen.get(text, entry))
        yield batch.take(pa.array([row for _, _, row in chosen.values()], pa.int64()))


def _first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by prefix to one row ``key, check`` for each distinct text, with its smallest key."""
    root, held, last, kind = Node(), 0, None, pa.null()

    def first_rows() -> pa.RecordBatch:
        found = [(key, check) for _, key, check in entries(root)]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], kind), pa.array([c for _, c in found], pa.int64())], ["key", "check"])

    for batch in batches:
        kind, (keys, checks, texts, prefixes) = batch.column(0).type, batch.columns
        for key, check, text, prefix in zip(keys.to_pylist(), checks.to_pylist(), texts.cast(pa.binary()).to_pylist(), prefixes.to_pylist()):
            # Copies share a prefix, so a trie is complete when another prefix begins.
            if held > TRIE_BYTES and prefix != last:
                yield first_rows()
                root, held = Node(), 0
            insert(root, text, (key is None, key, check))
            held, last = held + len(text), prefix
    if last is not None:
        yield first_rows()


def _with_prefixes(texts: DataFrame, most: float) -> DataFrame:
    """Add ``prefix``, long enough that different texts of one prefix have about ``most`` bytes or fewer."""
    length, text = PREFIX, F.col("text")
    rows = texts.withColumn("prefix", F.substring(text, 1, length))
    while True:
        held = rows.groupBy("prefix").agg(F.sum(F.octet_length("text")).alias("held"), F.min("check").alias("low"), F.max("check").alias("high"))
        crowded = stored(held.where((F.col("held") > most) & (F.col("low") < F.col("high"))).select("prefix", F.lit(True).alias("crowded")), "prefixes")
        if crowded.isEmpty():
            return rows
        length *= GROWTH
        longer = F.when(F.col("crowded"), F.substring(text, 1, length)).otherwise(F.col("prefix"))
        rows = rows.join(crowded, "prefix", "left").withColumn("prefix", longer).drop("crowded")


def first_copies(texts: DataFrame, total: int) -> DataFrame:
    """The smallest key of every distinct text: ``key, check``.

    ``texts`` has ``key``, ``check`` (a hash of the text) and ``text`` without nulls; ``total`` is the
    number of bytes in it.  Copies within a batch are merged before the shuffle.
    """
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / TASK_BYTES))
    rows = _with_prefixes(texts, total / tasks)
    kind = texts.schema["key"].dataType
    merged = rows.select("key", "check", "text", "prefix").mapInArrow(_one_of_each, rows.select("key", "check", "text", "prefix").schema)
    ranged = merged.repartitionByRange(tasks, "prefix").sortWithinPartitions("prefix")
    return ranged.mapInArrow(_first_keys, T.StructType([T.StructField("key", kind), T.StructField("check", T.LongType())]))


def count_orders(failed: DataFrame, names: str) -> DataFrame:
    """Counts for every part, order of the filters and step.

    ``failed`` has, for groups of documents, ``part``, ``failed`` (the names of the filters that they fail),
    ``good``, ``toxic`` and their number ``n``.
    """
    orders = ["".join(order) for order in permutations(names)]
    steps = failed.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)"))

    def passes(filters: str) -> Column:
        """Whether the documents fail none of these filters."""
        return F.expr(f"translate({filters}, failed, '') = {filters}")

    fails, reached = F.contains("failed", "filter"), passes("substring(filter_order, 1, step - 1)")
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    counts = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(reached & ~fails).alias("kept"),
        total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(reached & fails & F.col("good")).alias("good_lost"),
        total(reached & fails & F.col("toxic")).alias("toxic_lost"),
    )
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))


def audit_filters(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang", filters: dict = FILTERS
) -> DataFrame:
    """What every filter removes at every place in the order of filters, for each value of ``part``.

    ``filters`` maps one-letter names to conditions; a filter of copies, :data:`COPIES`, joins them.  ``labels`` has
    ``key``, ``quality`` and ``toxic``.  One row for each ``part``, ``filter_order`` and ``step``, with the
    step's ``filter`` and numbers of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing it,
    but removed before), ``unique_fails`` (failing nothing else), ``good_lost`` and ``toxic_lost`` (removed here and
    labelled so), and ``shapley`` (removed by the filter, summed over all orders).

    A null text counts as empty, a null part as the empty string, and a null key as greater than all others.
    Rows with equal key and text are no copies of each other, but each counts.  A key that is labelled
    several times has every label given.  An empty table gives no rows.
    """
    names = "".join(filters) + COPIES
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.withColumn("check", F.xxhash64("text"))
    failing = F.arrow_udf(_failing(filters), "string")
    measured = stored(rows.select("key", "part", "check", F.octet_length("text").alias("size"), failing("text").alias("failed")), "failed")
    firsts = first_copies(rows.select("key", "check", "text"), measured.agg(F.sum("size")).first()[0] or 0)
    known = labels.groupBy(F.col(f"`{key}`").alias("key")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))

    a, b = measured.alias("a"), firsts.withColumn("is_first", F.lit(True)).alias("b")
    marked = a.join(b, F.col("a.key").eqNullSafe(F.col("b.key")) & (F.col("a.check") == F.col("b.check")), "left").select("a.*", "is_first")
    marked = marked.join(known, "key", "left").select(
        "part", F.when(F.col("is_first"), F.col("failed")).otherwise(F.concat("failed", F.lit(COPIES))).alias("failed"),
        *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")),
    )
    return count_orders(marked.groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n")), names)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters of documents overlap, for each language and order of the filters."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
