"""Quality selection by importance resampling.

Two generative models over hashed word n-grams are counted: one of the target
text, labelled as good and not toxic, and one of all text.  A document's
importance weight is the ratio of its probabilities under the two.  Adding a Gumbel
variable to each log weight and taking the largest sums samples documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.ordering import last_taken
from millwright.llm.words import mix, word_runs
from millwright.session import stored
from millwright.sources.tables import read_table

# Fewer buckets mix rare words with common pairs, which hides how telling they are.
BUCKET_BITS = 21
# Ratios reach the driver in packed blocks of so many buckets: 8 MB in all.
BLOCK = 4096
LABELLED = 50_000
# Added to the uses of a bucket in both models, so that neither is ever 0.
PRIOR = 1.0
# A bucket's ratio is drawn smoothly towards 1 as its uses differ by fewer standard deviations than this.
DEVIATIONS = 2.0


def _features(words) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words and word pairs of a run of texts: ``(bucket, text)``."""
    hashes = words.hashes()
    owner = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    pairs = mix(hashes[:-1] * np.uint64(31) + hashes[1:])[owner[:-1] == owner[1:]] if len(hashes) else hashes
    shift = np.uint64(64 - BUCKET_BITS)
    buckets = np.concatenate([hashes >> shift, pairs >> shift]).astype(np.int64)
    return buckets, np.concatenate([owner, owner[:-1][owner[:-1] == owner[1:]]]) if len(hashes) else owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``text, target`` to one count for each bucket of a task: ``bucket, n, n_target``."""
    n, n_target = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        target = batch.column(1).to_numpy(zero_copy_only=False)
        for row, to, words in word_runs(batch.column(0)):
            buckets, owner = _features(words)
            n += np.bincount(buckets, minlength=len(n))
            n_target += np.bincount(buckets[target[row:to][owner]], minlength=len(n))
    for used in np.split(np.flatnonzero(n), range(1 << 16, np.count_nonzero(n), 1 << 16)):
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), pa.array(n_target[used])], ["bucket", "n", "n_target"])


def _pack(ratios: pa.Table) -> pa.Table:
    """The ratios of one block of buckets as bytes; buckets that don't occur have ratio 0."""
    buckets, packed = ratios["bucket"].to_numpy(), np.zeros(BLOCK, np.float32)
    packed[buckets % BLOCK] = ratios["ratio"].to_numpy()
    return pa.table({"block": [int(buckets[0]) // BLOCK], "ratios": [packed.tobytes()]})


def bucket_ratios(counts: DataFrame) -> np.ndarray:
    """The logarithm of each bucket's ratio between the target and all text, from ``bucket, n, n_target``."""
    n, n_target = counts.agg(F.sum("n"), F.sum("n_target")).first()
    expected = F.col("n") * ((n_target or 0) / max(1, n or 0))
    trust = 1 - F.exp(-F.pow((F.col("n_target") - expected) / F.sqrt(expected + PRIOR) / DEVIATIONS, F.lit(4)))
    ratio = trust * F.log((F.col("n_target") + PRIOR) / (expected + PRIOR))
    packed = counts.select("bucket", ratio.alias("ratio")).groupBy(F.floor(F.col("bucket") / BLOCK)).applyInArrow(_pack, "block bigint, ratios binary")
    ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    for row in packed.collect():
        ratios[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(row["ratios"], np.float32)
    return ratios


def resample(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", share: float | None = None,
    labelled: int = LABELLED, seed: int = 1,
) -> DataFrame:
    """Sample documents in proportion to how much they resemble the target text.

    ``labels`` has ``key``, ``quality`` and ``toxic``; the target is what is labelled 1 and 0.  At most
    ``labelled`` rows of it, chosen by a hash of the key, fit the target model; all documents fit the other.
    Returns for every row of ``docs`` its ``key``, ``n_features``, ``log_weight`` and ``kept``.  ``share``
    of the rows is kept, by default the target's share of the labelled rows.  Null and empty
    texts have no features and a log weight of 0; a row with a null key can't be labelled.  Without
    any label, all weights are equal.  Reruns agree, and rows with equal key and text are treated alike.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(f"`{key}`").alias("key"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("target"))
    known = known.where("key is not null and target is not null").orderBy(F.xxhash64(F.lit(seed), "key"), "key").limit(labelled)
    known = stored(known.groupBy("key").agg(F.min("target").alias("target")), "labels")
    good = known.agg(F.avg(F.col("target").cast("double"))).first()[0]
    share = share if share is not None else 1.0 if good is None else good

    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    marked = source.join(F.broadcast(known.where("target")), "key", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = marked.mapInArrow(_count, "bucket bigint, n bigint, n_target bigint")
    counts = stored(counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")), "buckets")
    table = spark.sparkContext.broadcast(bucket_ratios(counts))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, words in word_runs(batch.column(1)):
                buckets, owner = _features(words)
                size, weight = np.bincount(owner, minlength=to - row), np.bincount(owner, table.value[buckets], to - row)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, to - row), pa.array(size.astype(np.int64)), pa.array(weight)], ["key", "n_features", "log_weight"])

    kind = docs.select(F.col(f"`{key}`")).schema[0].dataType.simpleString()
    rows = source.mapInArrow(weigh, f"key {kind}, n_features bigint, log_weight double")
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("gumbel"), F.col("key").cast("string")), 11) + 0.5) / float(1 << 53)
    rows = stored(rows.withColumn("place", F.log(-F.log(chance)) - F.col("log_weight")), "weights")
    last = last_taken(rows.select(F.lit(1).alias("size"), "place"), "place", share * rows.count())
    kept = F.lit(last is not None) & (F.col("place") <= F.lit(last))
    return rows.select(F.col("key").alias(key), "n_features", "log_weight", F.coalesce(kept, F.lit(False)).alias("kept"))


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents an importance sample towards good, non-toxic text keeps."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
