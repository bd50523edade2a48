"""Readers for the factory telemetry tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder.  Readers return lazy DataFrames, so the filters and projections of
the jobs reach the Parquet scan (pushed filters, pruned columns).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Tables that grow with the number of games and frames.
FRAME_TABLES = (
    "games",
    "planets",
    "machines",
    "veins",
    "entities",
    "factory_stats",
    "tech_states",
)

# Fixed game catalogues: a few hundred rows whatever the data volume.
CATALOGUES = ("item_protos", "tech_protos", "bonus_levels")

# Published outputs of the system: broker records and snapshot documents.
OUTPUT_TABLES = ("change_records", "snapshot_docs")

# What Spark's writers call the partition of null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def partition_folders(spark: SparkSession, path: str, column: str, values: set) -> dict[str | None, str]:
    """The folders of these values of a partition column, for those that the table has.

    One request gives the names of all partitions, whatever the number of ``values``; their files are not listed.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(root))
    # Line breaks, slashes and the like are escaped in names, so they can separate them.
    names = [p.rsplit("/", 1)[-1] for p in jvm.scala.Predef.genericWrapArray(found).mkString("\n").split("\n")]
    folders = {unquote(name.removeprefix(f"{column}=")): f"{path}/{name}" for name in names if name.startswith(f"{column}=")}
    named = {value: NULL_PARTITION if value is None else value for value in values}
    return {value: folders[name] for value, name in named.items() if name in folders}


def stream_glob(path: str) -> str:
    """A glob that matches exactly the dataset at ``path``.

    File stream sources take a folder or a glob, never a single file; a
    one-character class on the last letter turns a file path into a glob
    that matches only that file, and leaves a folder path equally usable.
    """
    path = path.rstrip("/")
    if not path or any(ch in path.rsplit("/", 1)[-1] for ch in "*?[]{}"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


class FactoryTables:
    """Lazy access to the tables of one data folder, by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
