"""Monthly account statements: billed lines, their plan fees and the usage charges of all lines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.functions.usage import event_date
from subscriber_reports.operators.activity import as_date, dedupe_records, first_delivery_sql, valid_usage
from subscriber_reports.session import fresh_path, shared_dir
from subscriber_reports.sinks.versioned import commit_version, read_current
from subscriber_reports.sources.tables import read_table

STATEMENTS = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("month", T.DateType()),
    T.StructField("n_lines", T.LongType()), T.StructField("fees", T.DoubleType()),
    T.StructField("usage_charge", T.DoubleType()), T.StructField("total", T.DoubleType())])

#: What tells the deliveries of a record apart, up to the last column that a statement uses.
_RECORD = ["subscriber_id", "event_time", "service", "direction", "other_party", "duration_s", "volume_kb", "charge"]


def account_statements(usage: DataFrame, subscribers: DataFrame, plans: DataFrame,
                       months: Sequence[dt.date]) -> DataFrame:
    """One row per account and month (named by its first day) with billed lines or usage records.

    A line is billed in a month if it was active at any time in it, at the
    full fee of its plan (nothing without one). Charges count each record
    once, by its first delivery for a known line, refunds included.
    """
    lines = subscribers.select("subscriber_id", "account_id", "tariff_code", "activated_on", "terminated_on",
                               F.explode(F.array(*map(F.lit, months))).alias("month"))
    billed = (lines.where(F.col("activated_on") <= F.last_day("month"))
              .where(F.col("terminated_on").isNull() | (F.col("terminated_on") >= F.col("month")))
              .join(plans.select("tariff_code", "monthly_fee"), "tariff_code", "left")
              .select("account_id", "month", F.lit(1).alias("line"), F.col("monthly_fee").alias("fee"),
                      F.lit(None).cast("double").alias("charge")))
    valid = valid_usage(usage)
    unknown = (valid.select("subscriber_id").distinct()
               .join(subscribers.select("subscriber_id"), "subscriber_id", "left_anti"))
    records = dedupe_records(valid.join(unknown, "subscriber_id", "left_anti"), _RECORD)
    charges = (records.withColumn("month", F.trunc(event_date(), "month")).where(F.col("month").isin(*months))
               .groupBy("subscriber_id", "month").agg(F.sum("charge").alias("charge"))
               .join(subscribers.select("subscriber_id", "account_id"), "subscriber_id")
               .select("account_id", "month", F.lit(0).alias("line"), F.lit(None).cast("double").alias("fee"), "charge"))
    fees, charge = (F.coalesce(F.sum(c), F.lit(0.0)) for c in ("fee", "charge"))
    return (billed.unionByName(charges).groupBy("account_id", "month")
            .agg(F.sum("line").alias("n_lines"), fees.alias("fees"), charge.alias("usage_charge"))
            .withColumn("total", F.col("fees") + F.col("usage_charge")))


def _month_root(target: str, month: dt.date) -> str:
    return f"{target.rstrip('/')}/{month:%Y-%m}"


def write_statements(usage: DataFrame, subscribers: DataFrame, plans: DataFrame, target: str,
                     months: Sequence[dt.date | str]) -> None:
    """Write the statements of ``months``; each month is a versioned table of its own, so others stay as they are."""
    spark = usage.sparkSession
    shared_dir(spark)
    days = [as_date(m).replace(day=1) for m in months]
    rows = account_statements(usage, subscribers, plans, days).checkpoint()
    for day in days:
        commit_version(spark, _month_root(target, day), rows.where(F.col("month") == F.lit(day)))


def read_statements(spark: SparkSession, target: str, months: Sequence[dt.date | str]) -> DataFrame:
    """The latest statements of ``months``."""
    return reduce(DataFrame.unionByName, [
        read_current(spark, _month_root(target, as_date(m)), STATEMENTS) for m in months])


def account_monthly_statement_job(spark: SparkSession, folder: str,
                                  months: Sequence[str] = ("2024-02-01", "2024-03-01")) -> DataFrame:
    """Write the statements of ``months`` to a fresh target and read them back."""
    target = fresh_path(spark, "statements")
    usage, subscribers, plans = (read_table(spark, folder, t) for t in ("usage_records", "subscribers", "tariff_plans"))
    write_statements(usage, subscribers, plans, target, months)
    return read_statements(spark, target, months)


_KNOWN = "event_time IS NOT NULL AND subscriber_id IN (SELECT subscriber_id FROM subscribers)"

ACCOUNT_MONTHLY_STATEMENT_SQL = f"""
WITH r AS ({first_delivery_sql(_KNOWN, _RECORD)}),
m AS (SELECT UNNEST([DATE '2024-02-01', DATE '2024-03-01']) AS month),
c AS (SELECT s.account_id, CAST(date_trunc('month', r.event_time) AS DATE) AS month, SUM(COALESCE(r.charge, 0)) AS charge
      FROM r JOIN subscribers s ON s.subscriber_id = r.subscriber_id GROUP BY 1, 2),
b AS (SELECT s.account_id, m.month, COUNT(*) AS n_lines, SUM(COALESCE(p.monthly_fee, 0)) AS fees
      FROM subscribers s JOIN m ON s.activated_on <= last_day(m.month)
                               AND (s.terminated_on IS NULL OR s.terminated_on >= m.month)
      LEFT JOIN tariff_plans p ON p.tariff_code = s.tariff_code GROUP BY 1, 2)
SELECT account_id, month, COALESCE(n_lines, 0) AS n_lines, COALESCE(fees, 0) AS fees, COALESCE(charge, 0) AS usage_charge,
       COALESCE(fees, 0) + COALESCE(charge, 0) AS total
FROM b FULL JOIN (SELECT * FROM c WHERE month IN (SELECT month FROM m)) AS u USING (account_id, month)
"""
