"""Phrases whose words occur together more often than their parts would by chance.

A phrase can't be more frequent than any part of it.  So Rabin-Karp fingerprints are counted
first: those of words, then those of pairs whose words are frequent, then those of longer
phrases whose pairs are frequent.  The text is read once more for what is left: phrases are
then counted by their words, so two phrases with one fingerprint stay apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.llm.words import LOWER, Words, mix
from millwright.session import stored
from millwright.sources.tables import read_table

LONGEST = 5
LEAST = 100
TOP = 2000

# What ends a piece of text, which no phrase crosses; and what separates words inside a piece.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~PIECE_ENDS
IN_WORD[[0x20, 0x09]] = False

# The base of the fingerprints' polynomials and its inverse, modulo 2 to the 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Characters of text hashed at a time, and fingerprints that a task holds before it counts them.
RUN_CHARS = 4 << 20
HELD = 4 << 20
# Bits of a filter for each fingerprint in it, and the size that no filter exceeds: 128 MB.
FILTER_BITS, MOST_BITS = 16, 30

Filter = np.ndarray


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, joined by line ends, some megabytes at a time."""
    for batch in batches:
        held: dict[str, list[str]] = {}
        chars: dict[str, int] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held.setdefault(lang, []).append(text)
            chars[lang] = chars.get(lang, 0) + len(text)
            if chars[lang] > RUN_CHARS:
                yield lang, "\n".join(held.pop(lang)).encode()
                del chars[lang]
        for lang, texts in held.items():
            yield lang, "\n".join(texts).encode()


class Run:
    """The words of some text and the fingerprints of its phrases."""

    def __init__(self, lang: str, text: bytes):
        data = LOWER[np.frombuffer(text, np.uint8)]
        inside = IN_WORD[data]
        self.words = Words(data, np.array([0, len(data)]), inside)
        self.size = len(self.words.first)
        self.piece = np.cumsum(PIECE_ENDS[data])[self.words.first] if self.size else np.zeros(0, np.int64)
        # sums[j] - sums[i] is the polynomial of words i to j, up to a power of the base.
        falling = np.cumprod(np.full(self.size, INVERSE, np.uint64))
        self.powers = np.cumprod(np.full(self.size, BASE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words.hashes() * falling, dtype=np.uint64)])
        self.salt = np.uint64(hash_text(lang))

    def fingerprints(self, length: int) -> np.ndarray:
        """One for every ``length`` words in a row, also across pieces."""
        sums = self.sums
        return mix((sums[length:] - sums[:-length]) * self.powers[: self.size - length + 1] + self.salt + np.uint64(length))

    def whole(self, length: int) -> np.ndarray:
        """Whether these words lie in one piece."""
        return self.piece[: self.size - length + 1] == self.piece[length - 1 :]

    def frequent(self, length: int, part: int, known: Filter | None) -> np.ndarray:
        """Where phrases start all of whose parts of ``part`` words may be frequent."""
        if self.size < length:
            return np.zeros(0, np.int64)
        possible = self.whole(length)
        if known is not None:
            parts = contains(known, self.fingerprints(part))
            for at in range(length - part + 1):
                possible = possible & parts[at : at + len(possible)]
        return np.flatnonzero(possible)

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        """The words of the phrases, with a space between them."""
        if not hasattr(self, "spaced"):
            # Each word is followed by one space, whatever separated it from the next.
            size = self.words.last - self.words.first
            self.ends = np.concatenate([[0], np.cumsum(size + 1)])
            at = np.arange(self.ends[-1]) + np.repeat(self.words.first - self.ends[:-1], size + 1)
            self.spaced = np.append(self.words.data, np.uint8(0x20))[at]
            self.spaced[self.ends[1:] - 1] = 0x20
        first, last = self.ends[starts], self.ends[starts + length] - 1
        bounds = np.concatenate([[0], np.cumsum(last - first)])
        at = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], last - first)
        return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(self.spaced[at])])


def hash_text(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    value = 0
    for byte in text.encode():
        value = (value * 0x100000001B3 + byte + 1) % (1 << 64)
    return value


def contains(known: Filter, fingerprints: np.ndarray) -> np.ndarray:
    """Whether the fingerprints may be in the filter; those in it always are."""
    bit = (fingerprints >> np.uint64(65 - int(len(known) * 8).bit_length())).astype(np.int64)
    return (known[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _count_fingerprints(lengths: range, part: int, known) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["fingerprint", "n"])

        for lang, text in _runs(batches):
            run = Run(lang, text)
            for length in lengths:
                starts = run.frequent(length, part, known and known.value)
                if len(starts):
                    held.append(run.fingerprints(length)[starts])
                    size += len(starts)
            if size > HELD:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    return count


def _count_phrases(longest: int, filters) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _runs(batches):
            run = Run(lang, text)
            # The number of all words stands under the empty phrase.
            phrases, numbers, sizes = [pa.array([b""], pa.large_binary())], [pa.array([run.size])], [0]
            for length in range(1, longest + 1):
                starts = run.frequent(length, length, filters.value[min(length, 3) - 1])
                found = run.phrases(starts, length).value_counts()
                phrases.append(found.field("values"))
                numbers.append(found.field("counts"))
                sizes.append(len(found))
            columns = [pa.concat_arrays(phrases).cast(pa.large_string()).cast(pa.string()), pa.concat_arrays(numbers)]
            lengths = pa.array(np.repeat(np.arange(longest + 1), [1, *sizes[1:]]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(lengths), pa.string()), columns[0], lengths, columns[1]], ["lang", "phrase", "length", "n"])

    return count


def fingerprint_filter(fingerprints: DataFrame) -> Filter:
    """A bitmap of fixed size whose set bits cover all ``fingerprint`` values.

    Tasks build it in blocks of 4 KB, and only these reach the driver.  Beyond a billion bits the filter
    lets more rare phrases through, which costs time but changes no result.
    """
    fingerprints = stored(fingerprints, "fingerprints")
    bits = min(MOST_BITS, max(15, math.ceil(math.log2(FILTER_BITS * (fingerprints.count() + 1)))))
    # Bitmap positions count from 1 within each block of 32,768 bits.
    bit = F.shiftrightunsigned("fingerprint", 64 - bits) + 1
    blocks = fingerprints.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(1 << (bits - 3), np.uint8)
    for row in blocks.toLocalIterator():
        out[(row["block"] - 1) * 4096 : row["block"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def cut_score(a: Column, total: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * a * total / (left * right))`` in whole numbers of up to 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", wide(a * 1000) * wide(total), wide(left) * wide(right))


def count_frequent_phrases(texts: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, length, n`` of all phrases of up to ``longest`` words with ``least`` occurrences or more in a language.

    ``texts`` has ``lang`` and ``text`` without nulls.  The phrase of length 0 counts all words.
    """
    spark, filters, known = texts.sparkSession, [], None
    for part, lengths in ((1, range(1, 2)), (1, range(2, 3)), (2, range(3, longest + 1))):
        counts = texts.mapInArrow(_count_fingerprints(lengths, part, known), "fingerprint bigint, n bigint")
        counts = counts.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        filters.append(fingerprint_filter(counts.select("fingerprint")))
        known = spark.sparkContext.broadcast(filters[-1])
    counts = texts.mapInArrow(_count_phrases(longest, spark.sparkContext.broadcast(filters)), "lang string, phrase string, length int, n bigint")
    return counts.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("length") == 0))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST, top: int | None = TOP
) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Texts are lower-cased (A to Z) and cut into pieces at punctuation and line ends.  A phrase has 2 to ``longest``
    words of one piece and at least ``least`` occurrences, overlapping ones included.  Cutting it in two gives ``1000 * a * n / (l * r)``, rounded
    down: ``a``, ``l`` and ``r`` are the occurrences of the phrase and its two parts, ``n`` those of all words.  Its
    ``score`` is the smallest of these, at the earliest cut that has it.  A phrase that never occurs outside a longer one is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, the first ``top`` of each language (None: all), by
    score, then ``a``, then the phrase.  A null language counts as ``und``, a null text as empty;
    repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    counted = stored(count_frequent_phrases(texts, longest, least), "phrases")
    frequent, totals = counted.where("length > 0"), counted.where("length = 0").select("lang", F.col("n").alias("total"))
    phrases = frequent.where("length > 1")

    # Between a phrase and a longer one around it lie phrases that grow by one word, all equally frequent.
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    inner = F.explode(F.array(part(F.lit(1), F.size(words) - 1), part(F.lit(2), F.size(words) - 1)))
    covered = phrases.where("length > 2").select("lang", inner.alias("phrase"), F.col("n").alias("around")).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = phrases.join(covered, ["lang", "phrase"], "left").where("around is null or around < n")

    k = F.col("k")
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("*", part(F.lit(1), k).alias("left"), part(k + 1, F.size(words)).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.join(totals, "lang").withColumn("score", cut_score(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
    rows = lowest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
