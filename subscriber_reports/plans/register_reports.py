"""Register, change-feed and top-up reports, and report-date parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_reports.functions.dates import parse_report_date as parse_date_text
from subscriber_reports.functions.dates import parse_report_date_strict as parse_date_text_strict
from subscriber_reports.operators.activity import as_date, midnight
from subscriber_reports.operators.register import (
    latest_changes, merge_status_changes, status_history, update_date_column)
from subscriber_reports.sources.tables import read_table


# -- date texts ----------------------------------------------------------------

def parse_report_date(spark: SparkSession, folder: str) -> DataFrame:
    """Requested report dates parsed leniently from their day-first texts."""
    requests = read_table(spark, folder, "report_requests")
    return requests.select("request_id", parse_date_text("date_text").alias("report_date"))


def parse_report_date_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Requested report dates parsed strictly (exact ``dd.MM.yyyy``, real days only)."""
    requests = read_table(spark, folder, "report_requests")
    return requests.select("request_id", parse_date_text_strict("date_text").alias("report_date"))


_LENIENT_SQL = r"""
CASE WHEN regexp_matches(date_text, '^[ \t]*(\d{1,2})\.[ \t]*(\d{1,2})\.[ \t]*(\d{4})([^0-9]|$)')
     THEN CAST(make_date(CAST(regexp_extract(date_text, '^[ \t]*(\d{1,2})\.[ \t]*(\d{1,2})\.[ \t]*(\d{4})', 3) AS INTEGER), 1, 1)
               + to_months(CAST(regexp_extract(date_text, '^[ \t]*(\d{1,2})\.[ \t]*(\d{1,2})\.[ \t]*(\d{4})', 2) AS INTEGER) - 1)
               + to_days(CAST(regexp_extract(date_text, '^[ \t]*(\d{1,2})\.[ \t]*(\d{1,2})\.[ \t]*(\d{4})', 1) AS INTEGER) - 1)
          AS DATE) END"""

PARSE_REPORT_DATE_SQL = f"SELECT request_id, {_LENIENT_SQL} AS report_date FROM report_requests"

PARSE_REPORT_DATE_STRICT_SQL = r"""
SELECT request_id,
       CASE WHEN regexp_matches(date_text, '^\d{2}\.\d{2}\.\d{4}$')
            THEN CAST(try_strptime(date_text, '%d.%m.%Y') AS DATE) END AS report_date
FROM report_requests
"""


# -- register refreshes ---------------------------------------------------------

def subscriber_date_update(spark: SparkSession, folder: str, report_date: str = "2024-02-17") -> DataFrame:
    """``last_active_date`` of every subscriber refreshed from successful top-ups."""
    subs = read_table(spark, folder, "subscribers")
    topups = read_table(spark, folder, "topups").where(F.col("status") == "ok")
    updated = update_date_column(subs.select("subscriber_id", "last_active_date"), topups,
                                 "subscriber_id", "last_active_date", report_date, "topup_time")
    return updated.select("subscriber_id", "last_active_date", "changed")


SUBSCRIBER_DATE_UPDATE_SQL = """
WITH t AS (
  SELECT subscriber_id, MAX(CAST(topup_time AS DATE)) AS latest FROM topups
  WHERE status = 'ok' AND CAST(topup_time AS DATE) <= DATE '2024-02-17' GROUP BY 1)
SELECT s.subscriber_id, GREATEST(s.last_active_date, t.latest) AS last_active_date,
       GREATEST(s.last_active_date, t.latest) IS DISTINCT FROM s.last_active_date AS changed
FROM subscribers s LEFT JOIN t ON t.subscriber_id = s.subscriber_id
"""


def status_log_clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed as an ordered history without repeats, flagging disagreements."""
    hist = status_history(read_table(spark, folder, "status_log"))
    mismatch = (F.col("prev_status").isNotNull() & F.col("old_status").isNotNull()
                & (F.lower("old_status") != F.col("prev_status")))
    return hist.select("change_id", "subscriber_id", "changed_at", F.col("seq").cast("int").alias("seq"),
                       "old_status", "new_status", "prev_status", mismatch.alias("mismatch"))


_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM status_log),
h AS (SELECT *, CAST(ROW_NUMBER() OVER w AS INTEGER) AS seq, LAG(new_status) OVER w AS prev_status,
             LEAD(changed_at) OVER w AS next_changed_at
      FROM d WINDOW w AS (PARTITION BY subscriber_id ORDER BY changed_at, change_id))
"""

STATUS_LOG_CLEAN_HISTORY_SQL = _HISTORY_SQL + """
SELECT change_id, subscriber_id, changed_at, seq, old_status, new_status, prev_status,
       COALESCE(prev_status IS NOT NULL AND old_status IS NOT NULL AND LOWER(old_status) <> prev_status, FALSE)
         AS mismatch
FROM h
"""


def status_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """One validity interval per status change (a slowly-changing history)."""
    hist = status_history(read_table(spark, folder, "status_log"))
    return hist.select("change_id", "subscriber_id", F.col("new_status").alias("status"),
                       F.col("changed_at").alias("valid_from"), F.col("next_changed_at").alias("valid_to"),
                       F.col("next_changed_at").isNull().alias("is_current"))


STATUS_HISTORY_INTERVALS_SQL = _HISTORY_SQL + """
SELECT change_id, subscriber_id, new_status AS status, changed_at AS valid_from,
       next_changed_at AS valid_to, next_changed_at IS NULL AS is_current
FROM h
"""


def subscriber_base_on_date(spark: SparkSession, folder: str, as_of: str = "2024-03-01") -> DataFrame:
    """The subscriber base by segment and status as it stood at the end of a day."""
    subs = read_table(spark, folder, "subscribers")
    end = dt.datetime.combine(as_date(as_of) + dt.timedelta(days=1), dt.time())
    latest = latest_changes(read_table(spark, folder, "status_log"), before=end)
    return (subs.select("subscriber_id", "segment")
            .join(latest.select("subscriber_id", F.col("latest_status").alias("status_asof")),
                  "subscriber_id", "left")
            .groupBy("segment", "status_asof").agg(F.count(F.lit(1)).alias("n_subscribers")))


SUBSCRIBER_BASE_ON_DATE_SQL = """
WITH l AS (
  SELECT subscriber_id, arg_max(new_status, (changed_at, change_id)) AS status_asof
  FROM status_log WHERE changed_at < TIMESTAMP '2024-03-02 00:00:00' GROUP BY 1)
SELECT s.segment, l.status_asof, COUNT(*) AS n_subscribers
FROM subscribers s LEFT JOIN l ON l.subscriber_id = s.subscriber_id
GROUP BY 1, 2
"""


def subscriber_status_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The register with each subscriber's latest status and latest tariff change applied."""
    subs = read_table(spark, folder, "subscribers")
    merged = merge_status_changes(subs, latest_changes(read_table(spark, folder, "status_log")))
    return merged.select("subscriber_id", "status", "tariff_code", "changed")


SUBSCRIBER_STATUS_MERGE_SQL = """
WITH l AS (
  SELECT subscriber_id, arg_max(new_status, (changed_at, change_id)) AS st,
         arg_max(tariff_code, (changed_at, change_id)) FILTER (WHERE tariff_code IS NOT NULL) AS tf
  FROM status_log GROUP BY 1)
SELECT s.subscriber_id, COALESCE(l.st, s.status) AS status, COALESCE(l.tf, s.tariff_code) AS tariff_code,
       COALESCE(l.st, s.status) IS DISTINCT FROM s.status
         OR COALESCE(l.tf, s.tariff_code) IS DISTINCT FROM s.tariff_code AS changed
FROM subscribers s LEFT JOIN l ON l.subscriber_id = s.subscriber_id
"""


# -- top-ups ------------------------------------------------------------------------

def topup_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Successful top-ups per day, channel and currency."""
    topups = read_table(spark, folder, "topups").where(F.col("status") == "ok")
    return (topups.groupBy(F.to_date("topup_time").alias("report_date"), "channel",
                           F.upper(F.trim("currency")).alias("currency"))
            .agg(F.count(F.lit(1)).alias("n_topups"), F.sum("amount").alias("amount"),
                 F.count_distinct("subscriber_id").alias("n_subscribers")))


TOPUP_DAILY_SUMMARY_SQL = """
SELECT CAST(topup_time AS DATE) AS report_date, channel, UPPER(TRIM(currency)) AS currency,
       COUNT(*) AS n_topups, SUM(amount) AS amount, COUNT(DISTINCT subscriber_id) AS n_subscribers
FROM topups WHERE status = 'ok' GROUP BY 1, 2, 3
"""


def days_since_last_topup(spark: SparkSession, folder: str, report_date: str = "2024-03-31") -> DataFrame:
    """For every prepaid subscriber, the last successful top-up day and the days since it."""
    day = as_date(report_date)
    topups = read_table(spark, folder, "topups")
    last = (topups.where((F.col("status") == "ok") & (F.col("topup_time") < midnight(day + dt.timedelta(days=1))))
            .groupBy("subscriber_id").agg(F.max(F.to_date("topup_time")).alias("last_topup_date")))
    prepaid = read_table(spark, folder, "subscribers").where(F.col("segment") == "PREPAID").select("subscriber_id")
    return (prepaid.join(last, "subscriber_id", "left")
            .select("subscriber_id", "last_topup_date",
                    F.datediff(F.lit(day), F.col("last_topup_date")).alias("days_since")))


DAYS_SINCE_LAST_TOPUP_SQL = """
WITH t AS (
  SELECT subscriber_id, MAX(CAST(topup_time AS DATE)) AS last_topup_date FROM topups
  WHERE status = 'ok' AND CAST(topup_time AS DATE) <= DATE '2024-03-31' GROUP BY 1)
SELECT s.subscriber_id, t.last_topup_date,
       CAST(DATE '2024-03-31' - t.last_topup_date AS INTEGER) AS days_since
FROM subscribers s LEFT JOIN t ON t.subscriber_id = s.subscriber_id
WHERE s.segment = 'PREPAID'
"""
