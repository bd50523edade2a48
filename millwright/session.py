"""Session helpers: a local session for tests and tools, and scratch folders.

Jobs that write tables or checkpoints take their location as an argument.
Where a caller has no location of its own, :func:`scratch_dir` hands out a
fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that every executor and a restarted driver see
the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    app_name: str = "millwright", cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A single-machine session with the settings the jobs assume.

    Adaptive execution re-plans joins and shuffle sizes from runtime
    statistics; the session time zone is UTC so that timestamps print the
    same everywhere (the jobs themselves never depend on it).  Without a
    ``checkpoint_dir``, a new temporary folder of this machine holds
    checkpoints, which only a single-machine session can use.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint_dir or tempfile.mkdtemp(prefix="run-"))
        .getOrCreate()
    )


def shared_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a new temporary folder,
    kept for the whole session.  On a cluster the setting is required, since
    executors can't see each other's local folders.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    The folder is not created; Spark's writers create it on first write.
    """
    return f"{shared_checkpoint_root(spark)}/millwright-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and return the written table.

    What follows reads the rows instead of computing them again, whichever
    executors are lost, and Spark plans with the table's real size.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
