"""Where jobs write: versioned table sets under one shared root.

Every job that changes data writes a complete new version of the tables it
produces into a fresh directory, and only then appends one row to a manifest
table. Readers take the latest published version, so a half-written version is
never read and no path that is being read is ever overwritten.

The root is, in order of preference: the ``spark.seedbank.root`` setting, the
cluster's ``spark.checkpoint.dir`` (a folder shared by all executors), or
``<spark.sql.warehouse.dir>/seedbank``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# Paths of published versions by their manifest entry, which never changes once written.
_PUBLISHED: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.seedbank.root", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/seedbank"
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share: the warehouse is local")
    return root.rstrip("/")


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match ``pattern``, on whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in files or [])


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_found(spark, path))


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file at ``path``; false if another writer has already."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return not files.exists(target) and files.createNewFile(target)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have a scratch table that this session wrote deleted when the session's process ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


def source_key(source: str) -> str:
    return hashlib.sha1(source.encode()).hexdigest()[:16]


def new_version_path(spark: SparkSession, dataset: str, source: str) -> tuple[str, str]:
    """A fresh directory for a new version of ``dataset`` derived from ``source``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"v{stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{work_root(spark)}/{dataset}/{source_key(source)}/{version}"
    return version, path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh directory for intermediate tables of one run (lineage cuts)."""
    return f"{work_root(spark)}/_scratch/{purpose}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, dataset: str, source: str, version: str, path: str) -> None:
    """Record a fully written version as the current one."""
    row = [(dataset, source, version, path, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
    # One directory per entry: publishers never write into a shared output path.
    entry = f"{work_root(spark)}/_manifest/{dataset}--{source_key(source)}--{version}"
    spark.createDataFrame(row, _MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(entry)


def versions(spark: SparkSession, dataset: str, source: str) -> list[str]:
    """Paths of all published versions, oldest first, including those of other processes."""
    entries = _found(spark, f"{work_root(spark)}/_manifest/{dataset}--{source_key(source)}--*/_SUCCESS")
    return [_published(spark, e.removesuffix("/_SUCCESS")) for e in entries]


def latest(spark: SparkSession, dataset: str, source: str) -> str | None:
    """Path of the latest published version, or ``None`` if there is none."""
    entries = _found(spark, f"{work_root(spark)}/_manifest/{dataset}--{source_key(source)}--*/_SUCCESS")
    return _published(spark, entries[-1].removesuffix("/_SUCCESS")) if entries else None


def _published(spark: SparkSession, entry: str) -> str:
    if entry not in _PUBLISHED:
        _PUBLISHED[entry] = spark.read.schema(_MANIFEST_SCHEMA).parquet(entry).first().path
    return _PUBLISHED[entry]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet and return a DataFrame that reads it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a scratch table and read it back.

    Used where one result feeds several later steps, so that it is computed
    once and the later plans start from files. The table goes when the process ends.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    remove_at_exit(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)
