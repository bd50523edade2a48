"""Prepare a training corpus from the ``documents`` table.

The stages run in order, each on all that the one before it kept.  A stage takes
``(spark, docs, data_dir)`` and returns documents with their columns unchanged; the
last one adds ``placed``, each document's shard and size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.llm.decontamination import drop_contaminated
from millwright.llm.mixing import mix_documents
from millwright.llm.near_duplicates import drop_near_duplicates
from millwright.llm.rules import keep_good
from millwright.llm.sharding import assign_shards
from millwright.session import stored
from millwright.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; null and empty texts do, so later stages see none."""
    return keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document to a shard of bounded size."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded corpus; each stage's result is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES) - 1:
            docs = stored(docs, "stage")
    return docs
