"""URL filtering: rules for hosts and paths, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of a URL's host
and path, trained from a table of labelled URLs.  It recognises the words that
unwanted sites put in their names, also in hosts that nobody has listed yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.words import mix, text_slices

# Lengths of the n-grams, and the number of buckets that they are hashed to.
GRAMS = (3, 4, 5)
BUCKET_BITS = 18
# At most so many labelled URLs, chosen by a hash, train the classifier.
LABELLED = 50_000
# Training: passes over the labelled URLs, their step, and what keeps single n-grams from deciding alone.
PASSES, STEP, DECAY = 200, 0.1, 1e-4
# Labelled tables tend to hold as many unwanted URLs as others, but few of all URLs are unwanted: a higher bar than a half.
BLOCK_ABOVE = 0.9
BLOCK, ALLOW = "block", "allow"

# Host: behind the first "://", up to "/", "?", "#" or the end; path: from there up to "?", "#" or the end.
URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host, its letters A to Z in lower case; empty for a null or a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The path as it stands; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits.

    A rule such as ``example.com/de/`` fits its host and all subdomains, for paths that start with
    its path.  Of rules with one length, the one with the longer host wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r.find("/"))):
        name, slash, start = text.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def marked_name(host: Column, path: Column) -> Column:
    """Host and path with marks, so that n-grams tell where each starts and ends."""
    return F.concat(F.lit("^"), host, F.lit("$"), path, F.lit("$"))


def _features(names: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The hashed n-grams of runs of names: ``(from_row, to_row, bucket, row)``."""
    for row, to, data, bounds in text_slices(names):
        owner, rolling, found = np.repeat(np.arange(to - row), np.diff(bounds)), np.zeros(len(data) + 1, np.uint64), []
        for n in range(1, max(GRAMS) + 1):
            rolling = rolling[:-1] * np.uint64(257) + data[n - 1 :]
            if n in GRAMS:
                whole = np.flatnonzero(owner[: len(rolling)] == owner[n - 1 :])
                found.append(((mix(rolling[whole]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), owner[whole]))
        yield row, to, np.concatenate([b for b, _ in found]), np.concatenate([o for _, o in found])


def _chance(weights: np.ndarray, buckets: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The probability that each of ``n`` names is unwanted; the last weight is the intercept."""
    return 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[buckets], n) + weights[-1], -500, 500)))


def train_url_classifier(names: pa.Array, blocked: np.ndarray) -> np.ndarray:
    """Weights of the n-gram buckets and an intercept, fitted to all names by adaptive gradient descent."""
    runs = list(_features(names))
    buckets, owner = np.concatenate([b for _, _, b, _ in runs]), np.concatenate([o + row for row, _, _, o in runs])
    weights, squares = np.zeros((1 << BUCKET_BITS) + 1), np.full((1 << BUCKET_BITS) + 1, 1e-12)
    for _ in range(PASSES):
        error = (_chance(weights, buckets, owner, len(names)) - blocked) / len(names)
        slope = np.append(np.bincount(buckets, error[owner], len(weights) - 1), error.sum()) + DECAY * weights
        squares += slope**2
        weights -= STEP * slope / np.sqrt(squares)
    return weights


def _scorer(weights) -> Callable[[pa.Array], pa.Array]:
    def score(names: pa.Array) -> pa.Array:
        runs = [_chance(weights.value, buckets, owner, to - row) for row, to, buckets, owner in _features(names)]
        return pa.array(np.concatenate(runs) if runs else np.zeros(0))

    return score


def filter_urls(
    pages: DataFrame, labelled: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
    most: int = LABELLED, block_above: float = BLOCK_ABOVE,
) -> DataFrame:
    """Judge every row's URL: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` maps rules to ``block`` or ``allow``; ``labelled`` has ``url`` and ``blocked`` (boolean), of which at most
    ``most`` rows, chosen by a hash, train the classifier.  The longest fitting rule decides; without one, the
    classifier blocks what it gives a ``score`` (a probability) above ``block_above``.  A URL without host and path
    (null, empty, or no ``://``) has score 0 and is allowed, as is everything that no rule covers when
    no URL is labelled.  Labelled rows with a null don't count.  Repeated rows are judged alike and stay.
    """
    spark, name = pages.sparkSession, marked_name(F.col("host"), F.col("path"))
    parts = lambda link: (url_host(link).alias("host"), url_path(link).alias("path"))
    known = labelled.where("url is not null and blocked is not null").orderBy(F.xxhash64("url"), "url", "blocked").limit(most)
    known = known.select(*parts(F.col("url")), "blocked").select(name.alias("name"), "blocked").toArrow()

    rows = pages.select(F.col(f"`{key}`").alias("key"), *parts(F.col(f"`{url}`")))
    score = F.lit(0.0)
    if len(known):
        weights = train_url_classifier(known["name"].combine_chunks(), known["blocked"].to_numpy().astype(float))
        scorer = F.arrow_udf(_scorer(spark.sparkContext.broadcast(weights)), "double")
        score = F.when(F.concat("host", "path") != "", scorer(name)).otherwise(0.0)
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    own = F.when(F.col("score") > block_above, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return rows.withColumn("score", score).select(F.col("key").alias(key), "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "score")
