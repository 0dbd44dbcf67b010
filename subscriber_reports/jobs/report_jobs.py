"""Daily and backfill runs of the active-subscriber report into its target."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.functions.dates import parse_report_date
from subscriber_reports.operators.active import active_subscribers, active_subscribers_range
from subscriber_reports.operators.activity import as_date
from subscriber_reports.sinks.report_target import (
    append_report, reload_report, stamped, write_report_day)


def parse_date_argument(spark: SparkSession, date_text: str) -> dt.date | None:
    """Parse one ``dd.MM.yyyy`` run argument with the same rules as the date column function."""
    row = spark.range(1).select(parse_report_date(F.lit(date_text).cast("string")).alias("d")).first()
    return row.d if row else None


def run_daily_active_report(usage: DataFrame, subscribers: DataFrame, target: str, date_text: str,
                            reload: bool, lookback_days: int = 1) -> dt.date:
    """Count subscribers active on the day named by ``date_text`` and write them to ``target``.

    The date and lookback are checked before anything is computed or
    written, so a bad argument leaves the target as it was.
    """
    spark = usage.sparkSession
    day = parse_date_argument(spark, date_text)
    if day is None:
        raise ValueError(f"report date {date_text!r} is not a dd.MM.yyyy date")
    if lookback_days is None or lookback_days < 1:
        raise ValueError(f"lookback_days must be at least 1, got {lookback_days!r}")
    rows = stamped(active_subscribers(usage, subscribers, day, lookback_days, ("segment",)))
    if reload:
        reload_report(rows, target)
    else:
        append_report(rows, target)
    return day


JOURNAL_SCHEMA = T.StructType([T.StructField("step", T.StringType()),
                               T.StructField("report_date", T.DateType()),
                               T.StructField("done_at", T.TimestampNTZType())])
STAGED_SCHEMA = T.StructType([T.StructField("report_date", T.DateType()),
                              T.StructField("segment", T.StringType()),
                              T.StructField("active_subscribers", T.LongType())])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _journal(spark: SparkSession, path: str, step: str, day: dt.date | None = None) -> None:
    spark.createDataFrame([(step, day, dt.datetime.now())], JOURNAL_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(path)


def run_active_backfill(usage: DataFrame, subscribers: DataFrame, target: str, start: dt.date | str,
                        end: dt.date | str, lookback_days: int, run_id: str,
                        max_days: int | None = None) -> bool:
    """Backfill the report for every day ``start..end``; True when the run is complete.

    The report for the whole range is computed once, from one scan of usage,
    and staged under the target partitioned by day. Days are then written in
    order: the first day reloads the target, each later day replaces its own
    partition. A journal under the target records finished days, so a run
    started again with the same ``run_id`` skips them (and never reloads
    again once the first day is done). A ``run_id`` that comes back with
    other dates or another lookback is refused before anything is written.
    ``max_days`` bounds the days written by one invocation.
    """
    first, last = as_date(start), as_date(end)
    if first > last:
        raise ValueError(f"start {first} is after end {last}")
    if lookback_days is None or lookback_days < 1:
        raise ValueError(f"lookback_days must be at least 1, got {lookback_days!r}")
    spark = usage.sparkSession
    base = f"{target.rstrip('/')}/_runs/{run_id}"
    journal_path, staging_path = f"{base}/journal", f"{base}/staged"
    journal = _read_or_empty(spark, journal_path, JOURNAL_SCHEMA).collect()
    steps = {r.step for r in journal}
    done = {r.report_date for r in journal if r.step == "day"}
    staged_as = f"staged {first} to {last}, lookback {lookback_days}"
    if others := {s for s in steps if s.startswith("staged")} - {staged_as}:
        raise ValueError(f"run {run_id!r} was started for other days: {', '.join(sorted(others))}")
    if staged_as not in steps:
        report = active_subscribers_range(usage, subscribers, first, last, lookback_days, ("segment",))
        (report.hint("rebalance", "report_date")
         .write.mode("overwrite").partitionBy("report_date").parquet(staging_path))
        _journal(spark, journal_path, staged_as)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(staging_path)
    written = 0
    day = first
    while day <= last:
        if day not in done:
            if max_days is not None and written >= max_days:
                return False
            rows = stamped(staged.where(F.col("report_date") == F.lit(day)))
            if day == first:
                reload_report(rows, target)
            else:
                write_report_day(rows, target)
            _journal(spark, journal_path, "day", day)
            written += 1
        day += dt.timedelta(days=1)
    return True
