"""Publishing of snapshot documents, on made-up ones."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from millwright.sources import snapshots as SP


def test_versions_can_be_read_a_few_documents_at_a_time(spark, scratch):
    frames = spark.range(0, 600, 1, 1).select(
        F.format_string("g%d", F.col("id") % 3).alias("game_id"), F.col("id").alias("tick"), F.timestamp_seconds(F.lit(600) - F.col("id")).alias("captured_at"),
        F.format_string('[{"planet_id": 1, "item_id": %d, "Product": null}]', "id").alias("body"),
    )
    SP.publish_snapshots(frames, scratch)
    files = [pq.ParquetFile(f).metadata for f in Path(scratch, "versions").rglob("*.parquet")]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == 600 and max(groups) <= SP.DOCUMENTS_IN_ROW_GROUP
    # The first ticks were captured last.
    assert sorted((r["game_id"], r["item_id"], r["Product"]) for r in SP.read_published(spark, scratch).collect()) == [("g0", 0, None), ("g1", 1, None), ("g2", 2, None)]
