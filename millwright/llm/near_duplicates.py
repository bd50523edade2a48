"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of ``BANDS`` bands, each of ``ROWS`` minhashes, are computed
for every document.  Every band of the first collection paired with every band
of the second makes a table key, so 32 minhashes give 64 tables of four
minhashes each.  Documents that share a key are candidates.  They meet in cells of
bounded size, where all members are compared by their full shingle sets at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.llm.components import component_roots
from millwright.llm.words import Words, mix, word_runs
from millwright.session import stored
from millwright.sources.tables import read_table

BANDS, ROWS = 8, 2
# A block holds about so many documents and shingles at most; a cell is one block or two.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 18
# Shells around a group's centre, counted in quarters of the largest distance of a link.
SHELLS = 4

_SEEDS = np.random.default_rng(20).integers(1, 2**62, 2 * BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text: ``(values, starts)``.

    Text ``i`` has ``values[starts[i]:starts[i + 1]]``, sorted 48-bit hashes of runs of
    ``length`` words.  A shorter text with words has one shingle, its whole sequence.
    """
    hashes, rows = words.hashes(), words.rows
    counts = np.diff(rows)
    n = len(hashes) - length + 1
    values, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if n > 0:
        values = hashes[:n].copy()
        for j in range(1, length):
            values = mix(values * _STEP + hashes[j : n + j])
        of = np.repeat(np.arange(len(counts)), counts)
        inside = of[:n] == of[length - 1 :]
        values, owner = values[inside], of[:n][inside]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = np.array([hash(tuple(hashes[rows[i] : rows[i + 1]].tolist())) & (2**64 - 1) for i in short], np.uint64)
        values, owner = np.concatenate([values, mix(whole)]), np.concatenate([owner, short])
    packed = (owner.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16))
    packed.sort()
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    starts = np.searchsorted(packed, np.arange(len(counts), dtype=np.uint64) << np.uint64(48))
    return packed & np.uint64(2**48 - 1), np.append(starts, len(packed))


def _signatures(length: int):
    """Batches of ``key, text`` to set size, a hash of the set, and the bands of both collections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, words in word_runs(batch.column(1)):
                values, starts = shingle_sets(words, length)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                at = starts[:-1][full]
                out = np.zeros((to - row, 2 + 2 * BANDS), np.uint64)
                if len(full):
                    out[full, 0] = np.add.reduceat(mix(values), at)
                    out[full, 1] = np.add.reduceat(mix(values ^ _STEP), at)
                    for band in range(2 * BANDS):
                        key = np.full(len(full), band, np.uint64)
                        for seed in _SEEDS[band * ROWS : (band + 1) * ROWS]:
                            least = np.minimum.reduceat((values ^ (values >> np.uint64(23))) * seed, at)
                            key = mix(key * _STEP + least)
                        out[full, 2 + band] = key
                signed = out.view(np.int64)
                ends = np.arange(to - row + 1, dtype=np.int32) * BANDS
                bands = [pa.ListArray.from_arrays(ends, signed[:, i : i + BANDS].ravel()) for i in (2, 2 + BANDS)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, to - row), pa.array(sizes.astype(np.int64)), pa.array(signed[:, 0].copy()), pa.array(signed[:, 1].copy()), *bands],
                    ["key", "n", "sum1", "sum2", "left", "right"],
                )

    return run


def _sets(column: pa.ChunkedArray | pa.Array, length: int) -> list[np.ndarray]:
    """The shingle set of every text."""
    sets = []
    for chunk in getattr(column, "chunks", [column]):
        for _, _, words in word_runs(chunk):
            values, starts = shingle_sets(words, length)
            sets += [values[i:j] for i, j in zip(starts[:-1], starts[1:])]
    return sets


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    sizes = np.array([len(x) for x in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1])
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    number, owner = np.cumsum(new[shared]) - 1, owner[shared]
    common = np.diag(sizes.astype(float))
    width = max(256, (1 << 21) // len(sets))
    for start in range(0, number[-1] + 1 if len(number) else 0, width):
        i, j = np.searchsorted(number, [start, start + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[i:j], number[i:j] - start] = 1
        common += holds @ holds.T
    np.fill_diagonal(common, sizes)
    return common


def _cell_links(length: int, percent: int):
    """A cell's ``id, text`` to links ``a, b`` that join what its near-duplicates join."""

    def run(cell: pa.Table) -> pa.Table:
        common = common_counts(_sets(cell["text"], length))
        sizes = common.diagonal()
        linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0)
        roots = np.arange(len(sizes))
        while True:
            nearest = np.where(linked, roots, len(sizes)).min(1, initial=len(sizes))
            nearest = np.minimum(nearest, roots)
            if (nearest == roots).all():
                break
            roots = nearest
        joined = np.flatnonzero(roots != np.arange(len(sizes)))
        return pa.table({"a": cell["id"].take(pa.array(roots[joined])), "b": cell["id"].take(pa.array(joined))})

    return run


def _distances(length: int, percent: int):
    """Batches of ``group, id, n, text, centre`` to the shell of each text around the centre, and whether they link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shells, linked = [], []
            for x, y in zip(_sets(batch.column(3), length), _sets(batch.column(4), length)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                every = len(x) + len(y) - common
                shells.append(SHELLS * 100 * (every - common) // (every * max(1, 100 - percent)))
                linked.append(100 * common >= percent * every)
            columns = [*batch.columns[:3], pa.array(shells, pa.int64()), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["group", "id", "n", "shell", "linked"])

    return run


def _blocks_needed() -> Column:
    return F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES))


def _shell_cells(dealt: DataFrame) -> DataFrame:
    """Cells for all pairs of ``group, id, n, shell`` that can be links: ``group, cell, id``.

    The distance between two sets is at least the difference of their distances to
    the centre, so links lie within ``SHELLS`` shells.  Members of the innermost ones are
    linked through the centre and need no cell of their own.
    """
    counts = stored(dealt.groupBy("group", "shell").agg(_blocks_needed().alias("blocks")), "shells")
    block = F.pmod(F.xxhash64("id"), "blocks")
    dealt = dealt.join(counts, ["group", "shell"]).select("group", "id", F.struct("shell", block.alias("block")).alias("one"))
    one = counts.select("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "shell")
    one = one.select("group", F.struct("shell", "block").alias("one"))
    near = (F.col("two.shell") - F.col("one.shell") <= SHELLS) & (F.col("two.shell") >= SHELLS) & (F.col("one") <= F.col("two"))
    pairs = stored(one.join(one.withColumnRenamed("one", "two"), "group").where(near), "cells")
    cell = F.struct("one", "two").alias("cell")
    ends = pairs.select("group", cell, F.explode(F.array_distinct(F.array("one", "two"))).alias("one"))
    return dealt.join(ends, ["group", "one"]).select("group", "cell", "id")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word shingles have a similarity of ``percent`` or more.

    Returns for every row of ``docs`` its ``key``, ``n_shingles``, ``component_id`` (the
    smallest key reachable over links, its own included) and ``kept`` (true where the
    two are equal).  Shingles are runs of ``length`` lower-cased words; a text with fewer
    words has one, the whole sequence.  Texts without words, and null texts, have none
    and link with nothing.  Rows that share a key count as one document.  Rows with a
    null key join groups but never name one; a group of such rows only has a null
    ``component_id`` and is kept.

    Equal shingle sets are merged first, so copies cost one comparison.  Table keys that
    share documents are gathered into groups, and every two documents that share a
    key meet in a group.  Groups of up to 512 documents are compared in one cell.  Larger
    ones are first compared with their centre.  Documents close to it are linked by that
    alone; the others meet, in cells of two blocks, those at a distance from the centre
    that allows a link.  The work thus grows with the square of a group's size only for texts
    that are far from its centre.  A pair at exactly 80% shares no key, and can be
    missed, once in 1,700 times.
    """
    kind = docs.schema[key].dataType
    fields = [T.StructField("key", kind), *(T.StructField(c, T.LongType()) for c in ("n", "sum1", "sum2"))]
    fields += [T.StructField(c, T.ArrayType(T.LongType())) for c in ("left", "right")]
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows = stored(source.mapInArrow(_signatures(length), T.StructType(fields)), "signatures")
    same = ["n", "sum1", "sum2"]

    # One class for each distinct set; texts without words stay alone.
    ids = stored(rows.where("n > 0").groupBy(*same).agg(F.min("key").alias("id")), "classes")
    classes = rows.where("n > 0").join(ids, same).where(F.col("key") == F.col("id")).select("id", "n", "left", "right")
    tables = F.flatten(F.transform("left", lambda x: F.transform("right", lambda y: F.xxhash64(x, y))))
    keys = classes.select("id", "n", F.explode(tables).alias("bucket"))
    buckets = keys.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    members = stored(keys.join(buckets, "bucket"), "members")

    # A bucket belongs to the group of the smallest id that any of its members meets.
    nearest = members.groupBy("id").agg(F.min("first").alias("nearest"))
    groups = members.join(nearest, "id").groupBy("bucket").agg(F.min("nearest").alias("group"))
    placed = stored(members.join(groups, "bucket").select("group", "id", "n").distinct(), "placed")
    texts = stored(source.withColumnRenamed("key", "id").join(placed.select("id").distinct(), "id", "left_semi"), "texts")

    large = stored(placed.groupBy("group").agg(_blocks_needed().alias("blocks")).where("blocks > 1").select("group"), "large")
    whole = placed.join(large, "group", "left_anti")
    centres = texts.select(F.col("id").alias("group"), F.col("text").alias("centre"))
    spokes = placed.join(large, "group", "left_semi").join(texts, "id").join(centres, "group").select("group", "id", "n", "text", "centre")
    dealt = [T.StructField("group", kind), T.StructField("id", kind), *(T.StructField(c, T.LongType()) for c in ("n", "shell")), T.StructField("linked", T.BooleanType())]
    dealt = stored(spokes.mapInArrow(_distances(length, percent), T.StructType(dealt)), "distances")

    cells = _shell_cells(dealt)
    cells = cells.unionByName(whole.select("group", F.lit(None).cast(cells.schema["cell"].dataType).alias("cell"), "id"))
    pair = T.StructType([T.StructField(c, kind) for c in ("a", "b")])
    links = cells.join(texts, "id").groupBy("group", "cell").applyInArrow(_cell_links(length, percent), pair)
    links = links.unionByName(dealt.where("linked").select(F.col("group").alias("a"), F.col("id").alias("b")))
    roots = component_roots(stored(links, "links"))

    named = rows.select("key", *same).join(ids, same, "left").join(roots, "id", "left")
    component = F.coalesce("root", "id", "key")
    return named.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` without near-duplicates of a row with a smaller key; columns unchanged.

    Of rows that share a key, one stays.  Null and empty texts are nobody's duplicates.
    """
    kept = near_duplicates(docs, key, **settings).where("kept").select(F.col(key).alias("kept_key")).distinct()
    inner = docs.select(F.col(f"`{key}`").alias("kept_key"), F.struct("*").alias("document"))
    named = inner.join(kept, "kept_key", "left_semi").groupBy("kept_key").agg(F.first("document").alias("document"))
    nameless = inner.where("kept_key is null").select("document").distinct()
    return named.select("document.*").unionByName(nameless.select("document.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles are at least 80% alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), length=2)
