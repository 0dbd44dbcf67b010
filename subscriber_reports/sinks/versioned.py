"""Tables kept as numbered versions under one folder.

``<root>/v000001-<id>``, ``<root>/v000002-<id>``, ... hold complete table
contents; ``<root>/_versions`` is a small Parquet log with one row per
committed version. A job that replaces a table writes a new version and
commits it by appending one log row, so the version being read is never
overwritten, a failed write leaves the previous version current (its
half-written folder is never referenced, and a retry writes to a folder
of its own), and earlier versions stay readable. Names starting with ``_`` are invisible to Spark's file
listing, so the log never mixes into the data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("path", T.StringType()),
                           T.StructField("committed_at", T.TimestampNTZType()),
                           T.StructField("note", T.StringType())])


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def read_log(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """``(version, path)`` of the latest committed version, or None."""
    rows = read_log(spark, root).orderBy(F.desc("version")).limit(1).collect()
    return (rows[0].version, rows[0].path) if rows else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex[:12]}"


def commit_version(spark: SparkSession, root: str, df: DataFrame, partition_by: list[str] | None = None,
                   note: str = "") -> str:
    """Write ``df`` as the next version of the table at ``root`` and make it current."""
    latest = current_version(spark, root)
    version = (latest[0] if latest else 0) + 1
    path = version_path(root, version)
    if partition_by:
        # Adaptive execution sizes the files of each partition value.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    entry = spark.createDataFrame([(version, path, dt.datetime.now(), note)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_log_path(root))
    return path


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current version read with an explicit schema, columns in schema order."""
    latest = current_version(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest[1]).select(*schema.fieldNames())
