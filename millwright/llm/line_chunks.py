"""Line dedup by content-defined chunks.

A rolling hash over the hashes of a text's lines decides where chunks of lines
end, so equal passages have equal chunks wherever they stand.  Chunks that occur
more than once in the corpus are removed, except for their first occurrence.
Their bytes are compared through 128-bit digests, so no text moves for it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.session import stored
from millwright.sources.tables import read_table

CUT = "struct<text: string, n_lines: bigint, removed: array<struct<first: bigint, last: bigint>>>"

# From its second line on, a chunk ends after one in LINES_PER_CHUNK lines.  A line of LONG_LINE bytes or more is a passage, and a chunk, of its own.
LINES_PER_CHUNK = 2
LONG_LINE = 250


def chunks(text: bytes) -> list[tuple[int, int]]:
    """Line ranges of the text's chunks, end exclusive."""
    out, first, rolling = [], 0, 0
    lines = text.split(b"\n")
    for i, line in enumerate(lines):
        if len(line) >= LONG_LINE:
            if first < i:
                out.append((first, i))
            out.append((i, i + 1))
            first, rolling = i + 1, 0
            continue
        # The shift drops all lines but the last two from the hash.
        rolling = ((rolling << 20) + zlib.crc32(line)) & 0xFFFFFFFF
        if i > first and (rolling >> 22) % LINES_PER_CHUNK == 0:
            out.append((first, i + 1))
            first = i + 1
    if first < len(lines):
        out.append((first, len(lines)))
    return out


def removable(lines: list[bytes]) -> bool:
    """Whether a chunk may go: it has several lines with text, or is one long line."""
    return len(lines[0]) >= LONG_LINE or sum(1 for line in lines if line.strip()) > 1


def digest(lines: list[bytes]) -> bytes:
    """What stands for a chunk's bytes: 128 bits, equal only for equal chunks."""
    return hashlib.blake2b(b"\n".join(lines), digest_size=16).digest()


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``key, text`` to the removable chunks: ``key, at`` (first line) and ``digest``."""
    for batch in batches:
        owner, at, digests = [], [], []
        for row, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
            lines = text.split(b"\n") if text else []
            for first, last in chunks(text) if text else []:
                if removable(lines[first:last]):
                    owner.append(row)
                    at.append(first)
                    digests.append(digest(lines[first:last]))
        key = batch.column(0).take(pa.array(owner, pa.int64()))
        yield pa.RecordBatch.from_arrays([key, pa.array(at, pa.int32()), pa.array(digests, pa.binary())], ["key", "at", "digest"])


def _cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
    """Remove the marked chunks.  Another text can share the key, so each is compared with its mark once more."""
    out = []
    for text, repeats in zip(texts.cast(pa.binary()).to_pylist(), marks.to_pylist()):
        if text is None:
            out.append({"text": None, "n_lines": 0, "removed": []})
            continue
        lines, removed = text.split(b"\n"), []
        if repeats:
            ends = dict(chunks(text))
            for at, marked in sorted((m["at"], m["digest"]) for m in repeats):
                if at in ends and digest(lines[at : ends[at]]) == marked:
                    removed.append({"first": at, "last": ends[at]})
        n = len(lines)
        for r in reversed(removed):
            del lines[r["first"] : r["last"]]
        out.append({"text": b"\n".join(lines).decode(), "n_lines": n, "removed": removed})
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("removed", pa.list_(span))]))


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove passages that an earlier document, or an earlier part of the same one, has too.

    Returns for every row its ``key``, the ``text`` that stays, ``n_lines`` before, and the
    ``removed`` line ranges (end exclusive).  The smallest key, then the first line, keeps
    a passage.  Only chunks of several lines with text, or one line of 250 bytes or more,
    are removed; what a text shares with none stays byte for byte.  A null text stays null and has 0
    lines; rows with a null key, and rows that share a key and text, stay whole
    where they hold the first occurrence.
    """
    cut = F.arrow_udf(_cut, CUT).asNondeterministic()
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    fields = [T.StructField("key", docs.schema[key].dataType), T.StructField("at", T.IntegerType()), T.StructField("digest", T.BinaryType())]
    found = stored(source.where("key is not null").mapInArrow(_chunk_rows, T.StructType(fields)), "chunks")
    repeated = found.groupBy("digest").agg(F.min(F.struct("key", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    others = found.join(repeated, "digest").where(F.struct("key", "at") != F.col("first")).select("key", "at", "digest").distinct()
    marks = others.groupBy("key").agg(F.collect_list(F.struct("at", "digest")).alias("marks"))
    rest = source.join(marks, "key", "left").select("key", cut("text", "marks").alias("cut"))
    return rest.select(F.col("key").alias(key), "cut.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))
