"""Loading snapshot versions into the history as they are published.

The versions listing (``object_key, version_id, uploaded_at, size_bytes,
body``) is read as a file stream; every micro-batch is loaded as the batch
loader does: valid elements appended to the history, rejected elements
quarantined with their reasons, unservable bodies reported.  Versions already
in the history are skipped, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright.schemas import SNAPSHOT_DOC_SCHEMA
from millwright.sources.history import load_versions
from millwright.sources.tables import stream_glob


def version_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SNAPSHOT_DOC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def stream_history_append(
    versions: DataFrame,
    history_path: str,
    quarantine_path: str,
    report_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the history loader over a stream of published versions."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            load_versions(batch.sparkSession, batch, history_path, quarantine_path, report_path)
        finally:
            batch.unpersist()

    writer = versions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
