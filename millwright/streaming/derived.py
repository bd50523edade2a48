"""Tables derived from a stream whose late rows can change earlier results.

Every micro-batch is stored as it came, in a folder of its own.  Results are then
computed anew from all stored rows of the games that the batch touches, and replace
these games' part of the derived table.  Spark runs a batch again if it was stopped:
the batch then replaces its own folder and the same parts of the table, so restarts,
repeated deliveries and the order of the batches leave no trace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.schemas import METRIC_COLUMNS, METRIC_SCHEMA, RECORD_KEY
from millwright.sources.batches import PARTS, distinct_values, part_of_key, store_batch, stored_rows
from millwright.sources.tables import path_exists

Derive = Callable[[DataFrame], DataFrame]


def update_derived(batch: DataFrame, batch_id: int, path: str, derive: Derive, parts: int = PARTS) -> None:
    """Store a batch of metric rows under its number and derive again what it touches."""
    spark = batch.sparkSession
    store_batch(batch.select(*METRIC_COLUMNS).distinct(), batch_id, f"{path}/batches", parts)
    rows = stored_rows(spark, f"{path}/batches")
    touched = distinct_values(rows.filter(F.col("batch") == batch_id), "part")
    derived = derive(rows.filter(F.col("part").isin(touched)).select(*METRIC_COLUMNS)).withColumn("part", part_of_key(parts))
    _replace_parts(derived, touched, path)


def _replace_parts(derived: DataFrame, parts: list[int], path: str) -> None:
    """Write the rows in place of these parts.  Each part gets a row without a key, so that one without results is replaced, too."""
    marks = derived.sparkSession.createDataFrame([(part,) for part in parts], "part int")
    rows = derived.unionByName(marks, allowMissingColumns=True).hint("rebalance", "part")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{path}/table")


def read_derived(spark: SparkSession, path: str) -> DataFrame:
    """The derived table's rows."""
    return spark.read.parquet(f"{path}/table").filter(F.col(RECORD_KEY).isNotNull()).drop("part")


def keep_derived(rows: DataFrame, derive: Derive, path: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``derive`` of all rows of a stream in the table under ``path``.

    ``derive`` maps the metric rows of some keys to their results, which hold the record key.  Progress is
    checkpointed beside the table, so a restart goes on where the last run ended.
    """
    spark = rows.sparkSession
    if not path_exists(spark, f"{path}/table"):
        nothing = derive(spark.createDataFrame([], METRIC_SCHEMA)).withColumn("part", F.lit(0))
        _replace_parts(nothing, [0], path)
    writer = rows.writeStream.queryName(name).option("checkpointLocation", f"{path}/checkpoint")
    writer = writer.foreachBatch(lambda batch, batch_id: update_derived(batch, batch_id, path, derive))
    return (writer.trigger(**trigger) if trigger else writer).start()
