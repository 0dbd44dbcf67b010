"""Taking delivered usage files into a store whole, or refusing them whole.

A run looks at the files that no earlier run has dealt with. It first counts
the invalid rows of each, then writes the rows of accepted files, valid and
invalid ones apart, into a folder of its own. What was written is counted from
the files' footers; only if the counts agree does the run enter its files in
the ledger.
Readers go by the ledger, so a run that stops midway, or whose input changed
under its hands, leaves nothing behind that counts, and its files are taken
up again by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.operators.joins import spread_lookup
from subscriber_reports.session import fresh_path, shared_dir
from subscriber_reports.sources.tables import USAGE_RECORDS, read_table

LEDGER = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("n_rows", T.LongType()),
                       T.StructField("n_invalid", T.LongType()), T.StructField("accepted", T.BooleanType()),
                       T.StructField("run", T.StringType())])
_STORED = T.StructType([*USAGE_RECORDS.fields, T.StructField("run", T.StringType()),
                        T.StructField("invalid", T.BooleanType())])
#: Unknown subscribers, or files of a run, up to which usage rows are checked where they are read, without a shuffle.
BROADCAST_ROWS = 500_000


class LoadMismatchError(RuntimeError):
    """The rows written are not the rows that were checked."""


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """One row per file that a run has accepted or refused."""
    return _read(spark, f"{store}/ledger", LEDGER)


def read_loaded(spark: SparkSession, store: str, invalid: bool = False) -> DataFrame:
    """The valid rows of all accepted files as delivered, or the invalid ones set aside."""
    runs = read_ledger(spark, store).where("accepted").select("run").distinct()
    rows = _read(spark, f"{store}/rows", _STORED).where(F.col("invalid") == F.lit(invalid))
    return rows.join(runs, "run", "left_semi").select(*USAGE_RECORDS.fieldNames())


def checked_rows(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``usage`` with ``invalid``: no known subscriber, no time, no service, or a duration below 0."""
    shared_dir(usage.sparkSession)
    unknown = (usage.select("subscriber_id").where("subscriber_id is not null").distinct()
               .join(subscribers.select("subscriber_id"), "subscriber_id", "left_anti").withColumn("unknown", F.lit(True))
               .checkpoint())
    faults = (F.col("subscriber_id").isNull() | F.col("unknown").isNotNull() | F.col("event_time").isNull()
              | F.col("service").isNull() | F.coalesce(F.col("duration_s") < 0, F.lit(False)))
    return spread_lookup(usage, unknown, "subscriber_id", "record_id", 16, BROADCAST_ROWS).withColumn(
        "invalid", faults).drop("unknown")


def accept_files(usage: DataFrame, subscribers: DataFrame, store: str, max_invalid: float = 0.05) -> None:
    """Load every new file of ``usage`` with at most the share ``max_invalid`` of invalid rows, and refuse the others.

    A file is all rows with the same ``source_file``; rows without one are
    passed over. Raises ``LoadMismatchError`` and loads nothing if the rows
    change between checking and writing.
    """
    spark, run = usage.sparkSession, uuid.uuid4().hex[:12]
    done = read_ledger(spark, store).select("source_file")
    names = usage.select("source_file").where("source_file is not null").distinct().join(done, "source_file", "left_anti")
    rows = checked_rows(usage, subscribers)
    files = (rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("invalid").alias("n_invalid"))
             .join(names, "source_file").withColumn("accepted", F.col("n_invalid") <= F.col("n_rows") * F.lit(max_invalid))
             .withColumn("run", F.lit(run)).checkpoint())
    accepted = files.where("accepted")
    wanted = accepted.agg(F.coalesce(F.sum("n_rows"), F.lit(0)), F.coalesce(F.sum("n_invalid"), F.lit(0))).first()
    loaded = spread_lookup(rows, accepted.select("source_file", "run"), "source_file", "record_id", 16,
                           BROADCAST_ROWS).where("run is not null")
    (loaded.select(*_STORED.fieldNames()).write.mode("append").partitionBy("run", "invalid").parquet(f"{store}/rows"))
    written = (_read(spark, f"{store}/rows", _STORED).where(F.col("run") == run)
               .agg(F.count(F.lit(1)), F.count_if("invalid")).first())
    if tuple(written) != tuple(wanted):
        raise LoadMismatchError(f"checked {tuple(wanted)} rows and invalid rows, but wrote {tuple(written)}")
    files.select(*LEDGER.fieldNames()).coalesce(1).write.mode("append").parquet(f"{store}/ledger")


def file_report(spark: SparkSession, store: str) -> DataFrame:
    """``source_file, n_rows, n_invalid, accepted, n_loaded``; the last is counted in the store."""
    loaded = read_loaded(spark, store).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_loaded"))
    return (read_ledger(spark, store).join(loaded, "source_file", "left")
            .select("source_file", "n_rows", "n_invalid", "accepted", F.coalesce("n_loaded", F.lit(0)).alias("n_loaded")))


def usage_file_acceptance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take the usage files of ``folder`` into a fresh store, run again over the same files, and report on each."""
    store = fresh_path(spark, "usage-files")
    for _ in range(2):
        accept_files(read_table(spark, folder, "usage_records"), read_table(spark, folder, "subscribers"), store)
    return file_report(spark, store)


USAGE_FILE_ACCEPTANCE_SQL = """
WITH f AS (
  SELECT source_file, COUNT(*) AS n_rows, COUNT(*) FILTER (
           WHERE subscriber_id IS NULL OR subscriber_id NOT IN (SELECT subscriber_id FROM subscribers)
              OR event_time IS NULL OR service IS NULL OR duration_s < 0) AS n_invalid
  FROM usage_records GROUP BY 1)
SELECT *, n_invalid * 20 <= n_rows AS accepted, CASE WHEN n_invalid * 20 <= n_rows THEN n_rows - n_invalid ELSE 0 END AS n_loaded
FROM f
"""
