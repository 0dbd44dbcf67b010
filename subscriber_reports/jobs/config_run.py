"""Report runs as configured by job documents.

A run's document names the SQL file of a report (``sqlFullFilePath``) and the
table its rows go to (``insertTable``). Runs are worked off in order. Each
report is computed once and stored before its target is touched, so a run that
fails leaves every target as it was, and the runs behind it go on.

Targets are versioned folders or tables of a database; which ones, and under
what connection, is decided by the caller at run time.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.functions.dates import parse_report_date
from subscriber_reports.functions.sql_text import sql_text
from subscriber_reports.plans.sql_reports import REPORT_TABLES
from subscriber_reports.plans.xml_reports import config_fields
from subscriber_reports.session import fresh_path, shared_dir
from subscriber_reports.sinks.versioned import commit_version, current_version, read_current
from subscriber_reports.sources.jdbc import write_jdbc_table
from subscriber_reports.sources.sql_files import parses_as_query
from subscriber_reports.sources.tables import read_table, register_views

log = logging.getLogger(__name__)

TARGET_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()), T.StructField("group_value", T.StringType()),
    T.StructField("active_subscribers", T.LongType())])
RUN_SCHEMA = "run_id long, target string, sql_path string, report_date date, rows_written long, error string"

#: Stores report rows in the named target; the flag tells whether to clear it first.
Store = Callable[[DataFrame, str, bool], None]


def target_folder(root: str, target: str) -> str:
    """Folder of a named target under ``root``; bytes that are unsafe in paths are written as ``%XX``."""
    safe = re.sub(r"[^A-Za-z0-9_.-]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), target)
    return f"{root.rstrip('/')}/target={safe}"


def folder_targets(root: str) -> Store:
    """Targets as versioned tables under ``root``."""

    def store(rows: DataFrame, target: str, reload: bool) -> None:
        path = target_folder(root, target)
        latest = None if reload else current_version(rows.sparkSession, path)
        if latest is None:
            commit_version(rows.sparkSession, path, rows, note="reload" if reload else "append")
        else:
            rows.write.mode("append").parquet(latest[1])

    return store


def database_targets(url: str, properties: dict[str, str] | None = None) -> Store:
    """Targets as tables of their own names in the database at ``url``."""
    return lambda rows, target, reload: write_jdbc_table(rows, url, target, reload, properties)


def report_rows(spark: SparkSession, statement: str, day: dt.date) -> DataFrame:
    """The rows of a report query for ``day``, refused unless they fit a target."""
    if not parses_as_query(spark, statement, ["report_date"]):
        raise ValueError("the statement is not a query")
    rows = spark.sql(statement, args={"report_date": day})
    names, types = [c.lower() for c in rows.columns], [f.dataType for f in rows.schema.fields]
    if (len(names) != 3 or (names[0], names[2]) != ("report_date", "active_subscribers")
            or not isinstance(types[0], T.DateType) or not isinstance(types[2], T.IntegralType)):
        raise ValueError(f"columns do not fit the target: {rows.schema.simpleString()}")
    return rows.toDF(*TARGET_SCHEMA.fieldNames()).select(
        *[F.col(f.name).cast(f.dataType) for f in TARGET_SCHEMA.fields])


def run_configured_reports(runs: DataFrame, sql_files: DataFrame, store: Store) -> DataFrame:
    """Work through ``runs`` in the order of ``run_id``; one row per run, with the reason if it failed.

    ``runs`` has ``run_id, config_path, config, date_text, reload``. A NULL
    ``reload`` appends. Of several SQL files with the same path the one with
    the smallest ``file_id`` counts. Reports read the registered views.
    """
    spark = runs.sparkSession
    shared_dir(spark)
    settings = config_fields(runs.select(F.col("run_id").alias("doc_id"), F.col("config_path").alias("path"),
                                         F.col("config").alias("content")))
    files = (sql_files.groupBy(F.col("path").alias("sqlFullFilePath"))
             .agg(F.min_by(F.struct("content", "encoding"), "file_id").alias("file"))
             .select("sqlFullFilePath", sql_text("file.content", "file.encoding").alias("sql")))
    # Spark parses SQL on the driver, so the statements of the runs travel there.
    plans = (runs.select("run_id", "reload", parse_report_date("date_text").alias("day"))
             .join(settings.withColumnRenamed("doc_id", "run_id").withColumn("readable", F.lit(True)), "run_id", "left")
             .join(files, "sqlFullFilePath", "left").orderBy("run_id").collect())
    results = []
    for run in plans:
        written = error = None
        try:
            if not run.readable:
                raise ValueError("the document cannot be read or has no parameters")
            if not (run.insertTable or "").strip() or not (run.sqlFullFilePath or "").strip():
                raise ValueError("the document names no target or no SQL file")
            if run.day is None:
                raise ValueError("the date text is not a date")
            if run.sql is None or not run.sql.decodes:
                raise ValueError("the SQL file is missing" if run.sql is None else "the SQL file does not decode")
            if len(run.sql.statements) != 1:
                raise ValueError(f"the SQL file holds {len(run.sql.statements)} statements")
            rows = report_rows(spark, run.sql.statements[0], run.day).checkpoint()
            store(rows, run.insertTable, bool(run.reload))
            written = rows.count()
        except Exception as failure:
            error = (str(failure).splitlines() or [type(failure).__name__])[0][:500]
            log.warning("report run %s failed: %s", run.run_id, error)
        results.append((run.run_id, run.insertTable, run.sqlFullFilePath, run.day, written, error))
    return spark.createDataFrame(results, RUN_SCHEMA)


def read_targets(spark: SparkSession, root: str, targets: list[str]) -> DataFrame:
    """``target`` and the stored rows of each named target under ``root``."""
    parts = [read_current(spark, target_folder(root, t), TARGET_SCHEMA).select(F.lit(t).alias("target"), "*")
             for t in targets]
    nothing = spark.createDataFrame([], T.StructType([T.StructField("target", T.StringType()), *TARGET_SCHEMA.fields]))
    return reduce(DataFrame.unionByName, parts, nothing)


def config_driven_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Work through the ``config_runs`` table into empty targets and return what all targets hold afterwards."""
    register_views(spark, folder, REPORT_TABLES)
    root = fresh_path(spark, "configured-targets")
    summary = run_configured_reports(read_table(spark, folder, "config_runs"), read_table(spark, folder, "sql_files"),
                                     folder_targets(root))
    done = summary.where("error is null").select("target").distinct().orderBy("target").collect()
    return read_targets(spark, root, [r.target for r in done])
