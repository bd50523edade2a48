"""Language-model scores by context-tree weighting over bytes.

A text is a sequence of tokens, its lower-cased words and one end.  Each token is
coded byte by byte, and each byte as eight binary choices.  A choice's context is
the bytes before it, at every depth from none to ``DEPTH``; at the start of a word they reach into the
word before.  Each context has a Krichevsky-Trofimov estimate of every choice, and context-tree
weighting mixes the estimates of all depths by how well they explain the
training text.

Spark counts, over the whole training text, how often each byte follows each context, and how often
each word occurs.  Every context that occurs stays in a table, one row for each choice made after it.  The
estimates are summed up depth by depth from the longest contexts to none and mixed on the way back.
The texts are then read again and their bytes looked up: the frequent ones in memory, the others by a join.

To find the bytes of a run of texts fast, each distinct word is read once for its later bytes, which don't
depend on the word before, and each distinct start of a token once for its first ``START`` bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.words import Words, word_runs
from millwright.session import stored
from millwright.sources.tables import read_table

DEPTH = 5
START = DEPTH - 1
TOP = DEPTH - 2
# Words and pairs of a context and a byte with at least these shares of all are looked up in memory: six million rows at most.
FREQUENT_WORD, FREQUENT_PAIR = 1e-6, 2e-7

END_BYTE, STOP_BYTE = 0x0A, 0x20  # the end's only byte, and the byte after each word
GROUP_ROWS = 200_000
HALF = math.log(2)
WORD = np.uint64(1 << 63)  # marks the hashes of words among the keys that are looked up


def _token_runs(column: pa.Array) -> Iterator[tuple[int, int, Words, np.ndarray]]:
    """The words of texts, each text closed by its end, and every token's start.

    A start is an integer: the first ``START`` bytes to code in its lower half, first one lowest, and the last
    ``START`` bytes of the word before in the upper half, latest one lowest.  Zeros fill both.
    """
    for row, to, words in word_runs(column):
        ends = words.rows[1:] + np.arange(to - row)
        word = np.ones(len(words.first) + to - row, bool)
        word[ends] = False
        first, last = np.full(len(word), len(words.data)), np.full(len(word), len(words.data) + 1)
        first[word], last[word] = words.first, words.last
        words.data = np.append(words.data, np.uint8(END_BYTE))
        words.first, words.last, words.rows = first, last, np.append(0, ends + 1)

        coded = np.append(np.maximum(words.data, 1), np.zeros(START, np.uint8)).astype(np.uint64)
        size, before = last - first, np.append(0, (last - first)[:-1])
        before[words.rows[:-1]] = 0
        start = np.zeros(len(word), np.uint64)
        for i in range(START):
            start |= np.where(i < size, coded[first + i], np.where((i == size) & word, STOP_BYTE, 0).astype(np.uint64)) << np.uint64(8 * i)
            start |= np.where(i < before, coded[np.append(0, last[:-1]) - 1 - i], np.uint64(0)) << np.uint64(8 * (START + i))
        yield row, to, words, start


def _rest_keys(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a context and the byte after it in the chosen words, from byte ``START`` to the stop."""
    first, size = words.first[which], words.last[which] - words.first[which]
    n = np.maximum(size + 1 - START, 0)
    item = np.repeat(np.arange(len(which)), n)
    place = START + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
    at = first[item] + place
    coded = np.maximum(words.data, 1)
    key = np.where(place == START, STOP_BYTE, coded[at - DEPTH]).astype(np.uint64)
    for back in range(DEPTH - 1, 0, -1):
        key = key << np.uint64(8) | coded[at - back]
    return item, key << np.uint64(8) | np.where(place == size[item], STOP_BYTE, coded[at]).astype(np.uint64)


def _start_keys(start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a context and the byte after it in the starts of tokens."""
    # A word's first byte follows the stop of the word before.
    context = np.uint64(STOP_BYTE) | start >> np.uint64(8 * START) << np.uint64(8)
    items, keys = [], []
    for i in range(START):
        byte = start >> np.uint64(8 * i) & np.uint64(0xFF)
        pair = context << np.uint64(8) | byte
        items.append(np.flatnonzero(byte))
        keys.append(pair[items[-1]])
        context = pair & np.uint64((1 << 8 * DEPTH) - 1)
    return np.concatenate(items), np.concatenate(keys)


def _keys(words: Words, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What to count or look up for a run of tokens: ``parts, item, key``.

    Items are the distinct words and the distinct starts.  Each token has two, one row of ``parts``.  ``item`` and
    ``key`` list the keys of each item: a word's marked hash, and integers of a context and the byte after it.
    """
    hashes, first, word = np.unique(words.hashes() | WORD, return_index=True, return_inverse=True)
    starts, begin = np.unique(start, return_inverse=True)
    rest, rest_keys = _rest_keys(words, first)
    of_start, start_keys = _start_keys(starts)
    item = np.concatenate([np.arange(len(hashes)), rest, of_start + len(hashes)])
    return np.stack([word, begin + len(hashes)], 1), item, np.concatenate([hashes, rest_keys, start_keys]).view(np.int64)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``text, train`` to ``key, n``: the uses of each key in training texts."""
    for batch in batches:
        train = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for row, to, words, start in _token_runs(batch.column(0)):
            parts, item, key = _keys(words, start)
            uses = np.bincount(parts.ravel(), np.repeat(train[row:to], 2 * np.diff(words.rows)))
            found, group = np.unique(key, return_inverse=True)
            n = np.bincount(group, uses[item], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["key", "n"])


def _log_gamma(x, log):
    """Stirling's series, after a shift by 8 that makes it exact to ten digits."""
    shifted, steps = x + 8, x
    for i in range(1, 8):
        steps = steps * (x + i)
    return (shifted - 0.5) * log(shifted) - shifted + 0.9189385332046727 + 1 / (12 * shifted) - 1 / (360 * shifted * shifted * shifted) - log(steps)


def _own(zeros, ones, log=np.log):
    """The log probability that the Krichevsky-Trofimov estimator gives to all that was chosen after a context, for arrays or columns."""
    return _log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log) - _log_gamma(zeros + ones + 1.0, log) - math.log(math.pi)


def _last(depth: int) -> Column:
    """The last ``depth`` bytes of a context."""
    return F.col("context").bitwiseAND(F.lit((1 << (8 * depth)) - 1))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``GROUP_ROWS`` rows from rows sorted by ``suffix``, none of which is split between two tables."""
    held, size, limit = [], 0, GROUP_ROWS
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= limit:
            table = pa.Table.from_batches(held)
            suffix = table["suffix"].to_numpy()
            last = int(np.searchsorted(suffix, suffix[-1]))
            if last:
                yield table.slice(0, last)
            held, size = table.slice(last).to_batches(), len(table) - last
            limit = max(GROUP_ROWS, 2 * size)
    if size:
        yield pa.Table.from_batches(held)


def _subtrees(pair: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The contexts from ``DEPTH`` to ``TOP`` bytes of all that share their last ``TOP`` bytes.

    Returns the bits that code the byte of each ``pair``, eight in a row, and for every depth, longest first,
    ``node, index, zeros, ones, own, total``.  A node is a context and a choice (the bits of the byte before it,
    after a leading 1).  ``index`` leads there from the bits or from the nodes one byte longer.
    """
    step = np.arange(8)
    byte = (pair & 0xFF)[:, None]
    bits = (byte >> 7 - step & 1).ravel()
    node, index = np.unique((pair[:, None] & ~0xFF | (byte >> 8 - step) + (1 << step)).ravel(), return_inverse=True)
    uses = np.repeat(n, 8)
    zeros, ones = np.bincount(index, uses * (1 - bits)), np.bincount(index, uses * bits)
    total = _own(zeros, ones)
    levels = [(node, index, zeros, ones, total, total)]
    for depth in range(DEPTH - 1, TOP - 1, -1):
        node, index = np.unique(node & (1 << 8 * (depth + 1)) - 1, return_inverse=True)
        zeros, ones, deeper = (np.bincount(index, x) for x in (zeros, ones, total))
        own = _own(zeros, ones)
        total = np.logaddexp(own, deeper) - HALF
        levels.append((node, index, zeros, ones, own, total))
    return bits, levels


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``suffix, pair, n`` to the nodes of ``TOP`` bytes."""
    for table in _groups(batches):
        node, _, zeros, ones, _, total = _subtrees(table["pair"].to_numpy(), table["n"].to_numpy())[1][-1]
        columns = [node >> 8, (node & 0xFF).astype(np.int32), zeros, ones, total]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "choice", "zeros", "ones", "total"])


def _rate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``suffix, pair, n`` and, with ``known, left, one``, of the nodes of ``TOP`` bytes, to the score of each pair."""
    for table in _groups(batches):
        is_node = table["known"].is_valid().to_numpy()
        pair, n = (table[c].to_numpy()[~is_node] for c in ("pair", "n"))
        bits, levels = _subtrees(pair, n)
        order = np.argsort(table["pair"].to_numpy()[is_node])
        known, left, one = (table[c].to_numpy()[is_node][order] for c in ("known", "left", "one"))
        for depth in range(TOP + 1, DEPTH + 1):
            _, _, zeros, ones, own, total = levels[DEPTH - depth]
            up = levels[DEPTH - depth + 1][1]
            here = (ones + 0.5) / (zeros + ones + 1)
            share = np.exp(own - HALF - total) if depth < DEPTH else 1.0
            known, left = known[up] + left[up] * share * here, left[up] * (1 - share)
            one = np.where(zeros + ones > 0, known + left * here, one[up])
        one = one[levels[0][1]]
        score = np.log10(np.where(bits == 1, one, 1 - one)).reshape(-1, 8).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(pair >> 8), pa.array((pair & 0xFF).astype(np.int32)), pa.array(n), pa.array(score)], ["context", "byte", "n", "score"])


def weigh_contexts(pairs: DataFrame) -> DataFrame:
    """The log10 probability ``score`` of each ``byte`` after its ``context``, with its uses ``n``.

    ``pairs`` has each context of ``DEPTH`` bytes and byte once, with its uses ``n`` in the training
    text.  Pairs with none only ask for their probability.  A choice that was never made after a context
    is as likely there as after the longest shorter context where it was.

    Contexts that share their last ``TOP`` bytes are summed up and mixed in one task; there are 65,536 of
    them at most, however large the corpus is.  Shorter contexts are grouped and joined depth by depth.
    """
    pairs = pairs.select(_last(TOP).alias("suffix"), F.shiftleft("context", 8).bitwiseOR(F.col("byte").cast("long")).alias("pair"), "n")
    together = lambda rows: rows.repartition("suffix").sortWithinPartitions("suffix")
    levels = [stored(together(pairs).mapInArrow(_sum_subtrees, "context bigint, choice int, zeros double, ones double, total double"), "contexts")]
    own = _own(F.col("zeros"), F.col("ones"), F.log)
    for depth in range(TOP - 1, -1, -1):
        sums = [F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("total").alias("deeper")]
        level = levels[0].groupBy(_last(depth).alias("context"), "choice").agg(*sums).withColumn("own", own)
        mixed = F.greatest("own", "deeper") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("deeper")))) - HALF
        levels.insert(0, stored(level.select("context", "choice", "zeros", "ones", mixed.alias("total")), "contexts"))

    uses = F.col("zeros") + F.col("ones")
    here = (F.col("ones") + 0.5) / (uses + 1)
    chances = None
    for depth, level in enumerate(levels):
        if chances is None:
            level = level.select("*", F.lit(0.0).alias("before"), F.lit(1.0).alias("room"), F.lit(0.5).alias("above"))
        else:
            parents = chances.select(F.col("context").alias("parent"), "choice", F.col("known").alias("before"), F.col("left").alias("room"), F.col("one").alias("above"))
            level = level.withColumn("parent", _last(depth - 1)).join(parents, ["parent", "choice"])
        level = level.withColumn("share", F.exp(own - HALF - F.col("total")))
        known, left = F.col("before") + F.col("room") * F.col("share") * here, F.col("room") * (1 - F.col("share"))
        chances = level.select("context", "choice", known.alias("known"), left.alias("left"), F.when(uses > 0, known + left * here).otherwise(F.col("above")).alias("one"))
    nodes = chances.select(
        F.col("context").alias("suffix"), F.shiftleft("context", 8).bitwiseOR(F.col("choice").cast("long")).alias("pair"), F.lit(0).cast("long").alias("n"), "known", "left", "one"
    )
    return together(pairs.unionByName(nodes, allowMissingColumns=True)).mapInArrow(_rate_pairs, "context bigint, byte int, n bigint, score double")


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of those whose key's CRC-32 isn't a multiple of 10.

    Returns for every row its ``key``, ``held_out`` (true for the others), ``n_tokens``, ``n_known``
    (tokens that the training texts have), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed token counts), ``score`` (log10 probability by the byte model) and ``bits_per_byte``
    (the model's code length, over the bytes of words with one stop each).  A null or
    empty text has one token, its end.  A row with a null key is trained on.  Repeated rows
    are scored alike, and each adds to the counts.
    """
    spark = docs.sparkSession
    held = F.coalesce(F.crc32(F.col(f"`{key}`").cast("string")) % 10 == 0, F.lit(False))
    source = docs.select(F.col(f"`{key}`").alias("key"), held.alias("held_out"), F.col(f"`{text}`").alias("text"))
    counts = source.select("text", (~F.col("held_out")).alias("train")).mapInArrow(_count_keys, "key bigint, n bigint")
    counts = stored(counts.groupBy("key").agg(F.sum("n").alias("n")), "counts")
    words, pairs = counts.where("key < 0"), counts.where("key >= 0")
    total, distinct = (x or 0 for x in words.agg(F.sum("n"), F.sum((F.col("n") > 0).cast("long"))).first())
    n_bytes = pairs.agg(F.sum("n")).first()[0] or 0

    base = F.log10((F.col("n") + 0.1) / (total + 0.1 * (distinct + 1)))
    scores = weigh_contexts(pairs.select(F.shiftright("key", 8).alias("context"), F.col("key").bitwiseAND(0xFF).cast("int").alias("byte"), "n"))
    rated = stored(
        words.select("key", base.alias("value"), "n").union(scores.select(F.shiftleft("context", 8).bitwiseOR(F.col("byte").cast("long")), "score", "n")), "scores"
    )
    least = F.when(F.col("key") < 0, max(1.0, total * FREQUENT_WORD)).otherwise(max(1.0, n_bytes * FREQUENT_PAIR))
    often = rated.where(F.col("n") >= least).select("key", "value").toArrow()
    order = np.argsort(often["key"].to_numpy())
    table = spark.sparkContext.broadcast(tuple(often[c].to_numpy()[order] for c in ("key", "value")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum up the frequent keys of each text and list the others."""
        keys, values = table.value
        done = TaskContext.get().partitionId() << 33
        for batch in batches:
            for row, to, words, start in _token_runs(batch.column(2)):
                parts, item, key = _keys(words, start)
                at = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
                hit = keys[at] == key if len(keys) else np.zeros(len(key), bool)
                n, items = np.diff(words.rows), int(parts.max(initial=-1)) + 1
                owner = np.repeat(np.arange(to - row), n)

                def summed(which: np.ndarray, value: np.ndarray | None = None) -> np.ndarray:
                    of_item = np.bincount(item[which], None if value is None else value[at[which]], items)
                    return np.bincount(owner, of_item[parts].sum(1), to - row)

                # Every frequent word is known.
                known, base, score = summed(hit & (key < 0)), summed(hit & (key < 0), values), summed(hit & (key >= 0), values)
                others = key[~hit][np.argsort(item[~hit], kind="stable")]
                missed = np.bincount(item[~hit], minlength=items)
                each = missed[parts.ravel()]
                ends = np.append(0, np.cumsum(each))
                listed = np.arange(ends[-1]) + np.repeat((np.cumsum(missed) - missed)[parts.ravel()] - ends[:-1], each)
                # Every word has a stop, the end has none.
                size = np.bincount(owner, words.last - words.first + 1, to - row).astype(np.int64) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(done, done + to - row)), batch.column(0).slice(row, to - row), batch.column(1).slice(row, to - row),
                        pa.array(n.astype(np.int64)), pa.array(size), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score),
                        pa.ListArray.from_arrays(ends[2 * words.rows].astype(np.int32), pa.array(others[listed])),
                    ],
                    ["row", "key", "held_out", "n_tokens", "n_bytes", "known", "base", "score", "others"],
                )
                done += to - row

    kind = docs.select(F.col(f"`{key}`")).schema[0].dataType.simpleString()
    columns = f"row bigint, key {kind}, held_out boolean, n_tokens bigint, n_bytes bigint, known bigint, base double, score double, others array<bigint>"
    texts = stored(source.mapInArrow(add, columns), "texts")
    others = texts.select("row", F.explode("others").alias("key")).join(rated, "key")
    word = F.col("key") < 0
    more = others.groupBy("row").agg(
        F.count_if(word & (F.col("n") > 0)).alias("k"), F.sum(F.when(word, F.col("value"))).alias("b"), F.sum(F.when(~word, F.col("value"))).alias("s")
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return texts.join(more, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", plus("known", "k").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base", "b").alias("base_score"), plus("score", "s").alias("score"),
        (-plus("score", "s") / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is to a model of nine tenths of all documents."""
    return score_texts(read_table(spark, data_dir, "documents"))
