"""Secret scans: known patterns, and random strings found by token efficiency.

A tokenizer's vocabulary covers ordinary text with few tokens.  A string that
needs a token for every one or two characters looks like nothing in that
vocabulary, as keys and passwords do.  Digests, identifiers and time stamps
are known to look random and are left out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.sources.tables import read_table

# The kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST = {"assign": 8, "access": 16, "hex": 32}

# Split pattern of the vocabulary's tokenizer.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAST_CHARS = 20
CHARS_PER_TOKEN = 1.9
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_CHARS)
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"  # digests
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|[0-9TZ/_=+-]+)"  # numbers, dates and times
)
# A run that looks ordinary is split at these in turn, since a name or path can stand before a secret.
SEPARATORS = ("=", "/", "_-", "+")

SPANS = "array<struct<start: bigint, end: bigint, kind: string>>"


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("secrets", pat_str=PIECES, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _random_parts(text: str, start: int, end: int, encoding: tiktoken.Encoding, level: int = 0) -> Iterator[tuple[int, int]]:
    """The largest parts of a run that look random: the run itself, or else parts between separators."""
    run = text[start:end]
    if len(run) < LEAST_CHARS or KNOWN.fullmatch(run):
        return
    # Names of constants are words in capitals, which the vocabulary knows in lower case.
    words = run.lower() if run.isupper() and not any(c.isdigit() for c in run) else run
    if len(run) < CHARS_PER_TOKEN * len(encoding.encode_ordinary(words)):
        yield start, end
    elif level < len(SEPARATORS):
        for part in re.finditer(f"[^{re.escape(SEPARATORS[level])}]+", run):
            yield from _random_parts(text, start + part.start(), start + part.end(), encoding, level + 1)


def scan_text(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, in code points, by start and then by kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    # The other kinds hold no spaces, so only texts with a long word can have them.
    longest = max(map(len, text.split()), default=0)
    if longest >= LEAST["access"] and "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    if longest >= LEAST["hex"]:
        found += [(*m.span(), "hex") for m in HEX.finditer(text) if len(m[0]) >= LEAST["hex"]]
    if longest >= LEAST_CHARS:
        known = list(found)
        for m in CANDIDATE.finditer(text):
            parts = _random_parts(text, *m.span(), encoding)
            found += [(a, b, "random") for a, b in parts if not any(x < b and a < y for x, y, _ in known)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """A column with the spans of all secrets in ``text``.

    Spans have ``start``, ``end`` (code points, end exclusive) and ``kind``, and are
    sorted by start, then by kind.  ``assign`` is a value given to a password or the like,
    ``access`` an access key id, ``hex`` a long run of hexadecimal digits, each found
    leftmost and without overlaps within its kind.  ``random`` spans are found by token
    efficiency, where none of the others lies.  A null text has no spans.

    ``vocabulary`` is the path of a tiktoken rank file on the machine that starts the job,
    by default the one in the folder named by ``TOKENIZER_DIR``.
    """
    with open(vocabulary or vocabulary_path(), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf(SPANS)
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks.value)
        for column in texts:
            found = (scan_text(t, encoding) if t else [] for t in column.to_pylist())
            yield pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in x] for x in found], kind)

    return spans.asNondeterministic()(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts of the known kinds, and all spans as text."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", find_secrets(spark, F.col("text")).alias("spans"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(line(known), 256).alias("base_sha256"),
        line(F.col("spans")).alias("spans"),
    )
