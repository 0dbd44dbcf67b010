"""Active-subscriber reports over usage and the register.

Each report function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns the report DataFrame. The ``*_SQL`` constants
state the same reports in plain SQL over the tables registered under their
own names; the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_reports.functions.usage import clean_service, event_date, month_start
from subscriber_reports.operators.active import (
    active_subscribers, active_subscribers_range, trailing_active_counts)
from subscriber_reports.operators.activity import (
    activity_days, as_date, calendar, register_columns, valid_usage)
from subscriber_reports.sources.tables import read_table


def _usage_and_register(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "usage_records"), read_table(spark, folder, "subscribers")


# -- daily report ------------------------------------------------------------

def active_subscribers_daily(spark: SparkSession, folder: str, report_date: str = "2024-02-15",
                             lookback_days: int = 1) -> DataFrame:
    """Subscribers active on one report date, by segment (the flagship report)."""
    usage, subs = _usage_and_register(spark, folder)
    return active_subscribers(usage, subs, report_date, lookback_days, ("segment",))


ACTIVE_SUBSCRIBERS_DAILY_SQL = """
SELECT DATE '2024-02-15' AS report_date, s.segment,
       COUNT(DISTINCT u.subscriber_id) AS active_subscribers
FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
WHERE CAST(u.event_time AS DATE) = DATE '2024-02-15'
GROUP BY s.segment
"""


def active_subscribers_backfill(spark: SparkSession, folder: str, start: str = "2024-02-15",
                                end: str = "2024-02-19", lookback_days: int = 2) -> DataFrame:
    """The daily report for every day of a range, from one scan of usage."""
    usage, subs = _usage_and_register(spark, folder)
    return active_subscribers_range(usage, subs, start, end, lookback_days, ("segment",))


ACTIVE_SUBSCRIBERS_BACKFILL_SQL = """
WITH dates AS (
  SELECT CAST(DATE '2024-02-15' + INTERVAL (n) DAY AS DATE) AS report_date
  FROM range(5) AS t(n))
SELECT d.report_date, s.segment, COUNT(DISTINCT u.subscriber_id) AS active_subscribers
FROM dates d
JOIN usage_records u ON CAST(u.event_time AS DATE) BETWEEN d.report_date - 1 AND d.report_date
JOIN subscribers s ON s.subscriber_id = u.subscriber_id
GROUP BY 1, 2
"""


def active_subscribers_by_region(spark: SparkSession, folder: str,
                                 report_date: str = "2024-02-15") -> DataFrame:
    """Active subscribers on one day by home region, codes cleaned of case and blanks."""
    usage, subs = _usage_and_register(spark, folder)
    regions = subs.select("subscriber_id", F.upper(F.trim("home_region")).alias("region"))
    return active_subscribers(usage, regions, report_date, 1, ("region",))


ACTIVE_SUBSCRIBERS_BY_REGION_SQL = """
SELECT DATE '2024-02-15' AS report_date, UPPER(TRIM(s.home_region)) AS region,
       COUNT(DISTINCT u.subscriber_id) AS active_subscribers
FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
WHERE CAST(u.event_time AS DATE) = DATE '2024-02-15'
GROUP BY 2
"""


def active_subscribers_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active subscribers and rows per day and cleaned service code."""
    usage, subs = _usage_and_register(spark, folder)
    per_sub = (valid_usage(usage)
               .select("subscriber_id", event_date().alias("report_date"), clean_service().alias("service"))
               .where(F.col("service").isNotNull())
               .groupBy("subscriber_id", "report_date", "service")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_sub.join(register_columns(subs), "subscriber_id")
            .groupBy("report_date", "service")
            .agg(F.count(F.lit(1)).alias("active_subscribers"), F.sum("n").alias("n_records")))


ACTIVE_SUBSCRIBERS_BY_SERVICE_SQL = """
SELECT CAST(u.event_time AS DATE) AS report_date, LOWER(TRIM(u.service)) AS service,
       COUNT(DISTINCT u.subscriber_id) AS active_subscribers, COUNT(*) AS n_records
FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
WHERE u.event_time IS NOT NULL AND u.service IS NOT NULL
GROUP BY 1, 2
"""


def active_subscribers_by_cell_region(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subscribers per day by the region of the cells they used."""
    usage, subs = _usage_and_register(spark, folder)
    cells = (read_table(spark, folder, "cell_sites")
                               .select("cell_id", F.col("region_code").alias("region")))
    per_cell = (valid_usage(usage).where(F.col("cell_id").isNotNull())
                .select("subscriber_id", event_date().alias("report_date"), "cell_id")
                .distinct())
    per_region = per_cell.join(cells, "cell_id").select("subscriber_id", "report_date", "region").distinct()
    return (per_region.join(register_columns(subs), "subscriber_id")
            .groupBy("report_date", "region")
            .agg(F.count(F.lit(1)).alias("active_subscribers")))


ACTIVE_SUBSCRIBERS_BY_CELL_REGION_SQL = """
SELECT CAST(u.event_time AS DATE) AS report_date, c.region_code AS region,
       COUNT(DISTINCT u.subscriber_id) AS active_subscribers
FROM usage_records u
JOIN subscribers s ON s.subscriber_id = u.subscriber_id
JOIN cell_sites c ON c.cell_id = u.cell_id
WHERE u.event_time IS NOT NULL
GROUP BY 1, 2
"""


# -- trailing windows and months ---------------------------------------------

def rolling_active_counts(spark: SparkSession, folder: str, start: str = "2024-02-01",
                          end: str = "2024-03-31") -> DataFrame:
    """Daily, weekly and monthly actives as trailing windows ending on each day."""
    usage, subs = _usage_and_register(spark, folder)
    first, last = as_date(start), as_date(end)
    days = activity_days(usage, subs, first - dt.timedelta(days=29), last)
    return trailing_active_counts(days, first, last, {"dau": 1, "wau": 7, "mau": 30})


ROLLING_ACTIVE_COUNTS_SQL = """
WITH act AS (
  SELECT DISTINCT u.subscriber_id, CAST(u.event_time AS DATE) AS d
  FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
  WHERE u.event_time IS NOT NULL),
cal AS (
  SELECT CAST(t.ts AS DATE) AS report_date
  FROM range(TIMESTAMP '2024-02-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) AS t(ts))
SELECT c.report_date,
       COUNT(DISTINCT CASE WHEN a.d = c.report_date THEN a.subscriber_id END) AS dau,
       COUNT(DISTINCT CASE WHEN a.d > c.report_date - 7 THEN a.subscriber_id END) AS wau,
       COUNT(DISTINCT a.subscriber_id) AS mau
FROM cal c LEFT JOIN act a ON a.d BETWEEN c.report_date - 29 AND c.report_date
GROUP BY c.report_date
"""


def monthly_stickiness_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly actives, average daily actives and their ratio, per month and segment."""
    usage, subs = _usage_and_register(spark, folder)
    days = activity_days(usage, subs, dims=("segment",))
    per_sub = (days.groupBy(month_start("activity_date").alias("month"), "segment", "subscriber_id")
               .agg(F.count(F.lit(1)).alias("active_days")))
    month_days = F.dayofmonth(F.last_day("month"))
    return (per_sub.groupBy("month", "segment")
            .agg(F.count(F.lit(1)).alias("mau"), F.sum("active_days").alias("sub_days"))
            .select("month", "segment", "mau",
                    (F.col("sub_days") / month_days).alias("avg_dau"))
            .withColumn("stickiness", F.col("avg_dau") / F.col("mau")))


MONTHLY_STICKINESS_BY_SEGMENT_SQL = """
WITH act AS (
  SELECT DISTINCT u.subscriber_id, s.segment, CAST(u.event_time AS DATE) AS d
  FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
  WHERE u.event_time IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, segment, subscriber_id, d FROM act)
SELECT month, segment, COUNT(DISTINCT subscriber_id) AS mau,
       COUNT(*) / CAST(day(last_day(month)) AS DOUBLE) AS avg_dau,
       COUNT(*) / CAST(day(last_day(month)) AS DOUBLE) / COUNT(DISTINCT subscriber_id) AS stickiness
FROM m GROUP BY month, segment
"""


def new_active_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers per day and segment whose first activity falls on that day."""
    usage, subs = _usage_and_register(spark, folder)
    first = (valid_usage(usage).groupBy("subscriber_id")
             .agg(F.min(event_date()).alias("report_date")))
    return (first.join(register_columns(subs, ["segment"]), "subscriber_id")
            .groupBy("report_date", "segment")
            .agg(F.count(F.lit(1)).alias("new_subscribers")))


NEW_ACTIVE_SUBSCRIBERS_SQL = """
WITH f AS (
  SELECT u.subscriber_id, MIN(CAST(u.event_time AS DATE)) AS report_date
  FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
  WHERE u.event_time IS NOT NULL GROUP BY 1)
SELECT f.report_date, s.segment, COUNT(*) AS new_subscribers
FROM f JOIN subscribers s ON s.subscriber_id = f.subscriber_id
GROUP BY 1, 2
"""


def dormant_subscribers(spark: SparkSession, folder: str, report_date: str = "2024-03-31",
                        quiet_days: int = 30) -> DataFrame:
    """Register-active subscribers without activity in the last ``quiet_days`` days."""
    usage, subs = _usage_and_register(spark, folder)
    day = as_date(report_date)
    last = (valid_usage(usage, None, day).groupBy("subscriber_id")
            .agg(F.max(event_date()).alias("last_activity_date")))
    quiet_from = day - dt.timedelta(days=quiet_days - 1)
    return (subs.where(F.col("status") == "active").select("subscriber_id", "segment")
            .join(last, "subscriber_id", "left")
            .where(F.col("last_activity_date").isNull() | (F.col("last_activity_date") < F.lit(quiet_from))))


DORMANT_SUBSCRIBERS_SQL = """
WITH last AS (
  SELECT subscriber_id, MAX(CAST(event_time AS DATE)) AS last_activity_date
  FROM usage_records
  WHERE subscriber_id IS NOT NULL AND event_time IS NOT NULL
    AND CAST(event_time AS DATE) <= DATE '2024-03-31'
  GROUP BY 1)
SELECT s.subscriber_id, s.segment, l.last_activity_date
FROM subscribers s LEFT JOIN last l ON l.subscriber_id = s.subscriber_id
WHERE s.status = 'active'
  AND (l.last_activity_date IS NULL OR l.last_activity_date < DATE '2024-03-02')
"""


def reactivated_subscribers(spark: SparkSession, folder: str, start: str = "2024-02-15",
                            end: str = "2024-03-31", min_gap_days: int = 14) -> DataFrame:
    """Subscribers per day who return after at least ``min_gap_days`` without activity."""
    usage, subs = _usage_and_register(spark, folder)
    first, last = as_date(start), as_date(end)
    days = activity_days(usage, subs, None, last)
    by_sub = Window.partitionBy("subscriber_id").orderBy("activity_date")
    gaps = days.select("activity_date", F.datediff(
        F.col("activity_date"), F.lag("activity_date").over(by_sub)).alias("gap"))
    counts = (gaps.where((F.col("gap") >= min_gap_days) & (F.col("activity_date") >= F.lit(first)))
              .groupBy(F.col("activity_date").alias("report_date"))
              .agg(F.count(F.lit(1)).alias("reactivated")))
    return (calendar(first, last, like=usage).join(counts, "report_date", "left")
            .select("report_date", F.coalesce("reactivated", F.lit(0)).cast("long").alias("reactivated")))


REACTIVATED_SUBSCRIBERS_SQL = """
WITH act AS (
  SELECT DISTINCT u.subscriber_id, CAST(u.event_time AS DATE) AS d
  FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
  WHERE u.event_time IS NOT NULL),
g AS (SELECT subscriber_id, d, d - LAG(d) OVER (PARTITION BY subscriber_id ORDER BY d) AS gap FROM act),
cal AS (
  SELECT CAST(t.ts AS DATE) AS report_date
  FROM range(TIMESTAMP '2024-02-15', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) AS t(ts))
SELECT c.report_date, COUNT(g.subscriber_id) AS reactivated
FROM cal c LEFT JOIN g ON g.d = c.report_date AND g.gap >= 14
GROUP BY 1
"""


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of each week's newcomers, how many are active in each later week.

    Subscribers belong to the week (from Monday) of their first activity. A
    subscriber's distinct weeks fit in one short array, so one grouping gives
    both the cohort and the later weeks.
    """
    usage, subs = _usage_and_register(spark, folder)
    weeks = (activity_days(usage, subs).groupBy("subscriber_id")
             .agg(F.collect_set(F.trunc("activity_date", "week")).alias("weeks")))
    counts = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active")))
    # All of a cohort is active in its own week, so the largest count is its size.
    size = F.max("active").over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_week", "weeks_later", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


WEEKLY_RETENTION_COHORTS_SQL = """
WITH act AS (
  SELECT DISTINCT u.subscriber_id, CAST(date_trunc('week', u.event_time) AS DATE) AS w
  FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
  WHERE u.event_time IS NOT NULL),
f AS (SELECT subscriber_id, MIN(w) AS c FROM act GROUP BY 1),
n AS (SELECT c, COUNT(*) AS size FROM f GROUP BY 1)
SELECT f.c AS cohort_week, CAST((a.w - f.c) // 7 AS INTEGER) AS weeks_later, n.size AS cohort_size,
       COUNT(*) AS active, COUNT(*) / CAST(n.size AS DOUBLE) AS retention
FROM act a JOIN f ON f.subscriber_id = a.subscriber_id JOIN n ON n.c = f.c
GROUP BY 1, 2, 3
"""


# -- register breakdowns -------------------------------------------------------

def account_active_lines(spark: SparkSession, folder: str, start: str = "2024-03-01",
                         end: str = "2024-03-31") -> DataFrame:
    """For accounts with several lines, how many of them were active in a period."""
    usage, subs = _usage_and_register(spark, folder)
    active = (valid_usage(usage, as_date(start), as_date(end)).select("subscriber_id").distinct()
              .withColumn("active", F.lit(1)))
    return (subs.select("subscriber_id", "account_id").join(active, "subscriber_id", "left")
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count("active").alias("active_lines"))
            .where(F.col("n_lines") >= 2)
            .withColumn("active_share", F.col("active_lines") / F.col("n_lines")))


ACCOUNT_ACTIVE_LINES_SQL = """
WITH a AS (
  SELECT DISTINCT subscriber_id FROM usage_records
  WHERE event_time IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')
SELECT s.account_id, COUNT(*) AS n_lines, COUNT(a.subscriber_id) AS active_lines,
       COUNT(a.subscriber_id) / CAST(COUNT(*) AS DOUBLE) AS active_share
FROM subscribers s LEFT JOIN a ON a.subscriber_id = s.subscriber_id
GROUP BY 1 HAVING COUNT(*) >= 2
"""


def tariff_mix_of_active(spark: SparkSession, folder: str, report_date: str = "2024-02-15") -> DataFrame:
    """Active subscribers on one day by tariff plan, with each plan's share."""
    usage, subs = _usage_and_register(spark, folder)
    by_plan = active_subscribers(usage, subs, report_date, 1, ("tariff_code",))
    plans = read_table(spark, folder, "tariff_plans").select("tariff_code", "plan_name")
    # One row per tariff code: the share's denominator is a window over a
    # handful of rows.
    total = F.sum("active_subscribers").over(Window.partitionBy())
    return (by_plan.join(plans, "tariff_code", "left")
            .select("tariff_code", "plan_name", "active_subscribers",
                    (F.col("active_subscribers") / total).alias("share")))


TARIFF_MIX_OF_ACTIVE_SQL = """
WITH a AS (
  SELECT s.tariff_code, COUNT(DISTINCT u.subscriber_id) AS active_subscribers
  FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
  WHERE CAST(u.event_time AS DATE) = DATE '2024-02-15'
  GROUP BY 1)
SELECT a.tariff_code, p.plan_name, a.active_subscribers,
       a.active_subscribers / CAST(SUM(a.active_subscribers) OVER () AS DOUBLE) AS share
FROM a LEFT JOIN tariff_plans p ON p.tariff_code = a.tariff_code
"""


def time_to_first_use(spark: SparkSession, folder: str, start: str = "2024-02-01",
                      end: str = "2024-03-31") -> DataFrame:
    """Days from activation to first network activity, for lines activated in a period."""
    usage, subs = _usage_and_register(spark, folder)
    first, last = as_date(start), as_date(end)
    new_lines = subs.where(F.col("activated_on").between(F.lit(first), F.lit(last))) \
        .select("subscriber_id", "activated_on")
    days = (valid_usage(usage, first, None)
            .select("subscriber_id", event_date().alias("d")).distinct())
    first_use = (days.join(new_lines, "subscriber_id")
                 .where(F.col("d") >= F.col("activated_on"))
                 .groupBy("subscriber_id").agg(F.min("d").alias("first_use_date")))
    return (new_lines.join(first_use, "subscriber_id", "left")
            .select("subscriber_id", "activated_on", "first_use_date",
                    F.datediff("first_use_date", "activated_on").alias("days_to_first_use")))


TIME_TO_FIRST_USE_SQL = """
WITH n AS (
  SELECT subscriber_id, activated_on FROM subscribers
  WHERE activated_on BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'),
f AS (
  SELECT n.subscriber_id, MIN(CAST(u.event_time AS DATE)) AS first_use_date
  FROM n JOIN usage_records u ON u.subscriber_id = n.subscriber_id
  WHERE u.event_time IS NOT NULL AND CAST(u.event_time AS DATE) >= n.activated_on
  GROUP BY 1)
SELECT n.subscriber_id, n.activated_on, f.first_use_date,
       CAST(f.first_use_date - n.activated_on AS INTEGER) AS days_to_first_use
FROM n LEFT JOIN f ON f.subscriber_id = n.subscriber_id
"""


# -- estimates and restatements ------------------------------------------------

def approx_active_subscribers(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Daily active subscribers per segment from HyperLogLog sketches.

    Each (day, segment) keeps one sketch of fixed size (2^lg_config_k
    registers), filled from the usage rows themselves and merged map-side;
    no list of distinct subscribers is built, and repeated rows change
    nothing. The sketches could be stored and unioned into weekly or monthly
    uniques without rescanning usage.
    """
    usage, subs = _usage_and_register(spark, folder)
    return (valid_usage(usage).select("subscriber_id", event_date().alias("report_date"))
            .join(register_columns(subs, ["segment"]), "subscriber_id")
            .groupBy("report_date", "segment")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("subscriber_id", lg_config_k))
                 .cast("double").alias("active_estimate")))


def late_arrival_restatement(spark: SparkSession, folder: str,
                             cutoff: str = "2024-03-01 00:00:00") -> DataFrame:
    """Report days whose counts change once rows loaded after ``cutoff`` are included.

    One pass: per (subscriber, day) keep the earliest load time; the
    subscriber counted before the cutoff exactly when that time is at or
    before it.
    """
    usage, subs = _usage_and_register(spark, folder)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    pairs = (valid_usage(usage)
             .groupBy("subscriber_id", event_date().alias("report_date"))
             .agg(F.min("loaded_at").alias("first_loaded")))
    return (pairs.join(register_columns(subs, ["segment"]), "subscriber_id")
            .groupBy("report_date", "segment")
            .agg(F.count_if(F.col("first_loaded") <= cut).alias("before_count"),
                 F.count(F.lit(1)).alias("after_count"))
            .where(F.col("before_count") != F.col("after_count")))


LATE_ARRIVAL_RESTATEMENT_SQL = """
WITH act AS (
  SELECT u.subscriber_id, s.segment, CAST(u.event_time AS DATE) AS report_date, u.loaded_at
  FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
  WHERE u.event_time IS NOT NULL),
c AS (
  SELECT report_date, segment,
         COUNT(DISTINCT CASE WHEN loaded_at <= TIMESTAMP '2024-03-01 00:00:00' THEN subscriber_id END) AS before_count,
         COUNT(DISTINCT subscriber_id) AS after_count
  FROM act GROUP BY 1, 2)
SELECT * FROM c WHERE before_count <> after_count
"""



# -- checking a stored report -------------------------------------------------------

def audit_report_target(stored: DataFrame, usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compare stored daily report rows with a fresh computation over the same days.

    ``report_date, segment, stored_rows, stored_value, recomputed, status``
    for every (day, segment) in either side, over the stored rows' date
    span. ``status`` is 'missing' (recomputed, not stored), 'duplicated'
    (stored more than once), 'differs' (stored value is not the recomputed
    count; no activity counts 0) or 'ok'. The span is one scalar read from
    the stored rows; the recomputation is one scan of usage.
    """
    span = stored.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")).first()
    per_key = stored.groupBy("report_date", "segment").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.max("active_subscribers").alias("stored_value"),
        F.min("active_subscribers").alias("stored_low"))
    if span.lo is None:
        fresh = subscribers.sparkSession.createDataFrame(
            [], "report_date date, segment string, active_subscribers long")
    else:
        fresh = active_subscribers_range(usage, subscribers, span.lo, span.hi, 1, ("segment",))
    s, f = per_key.alias("s"), fresh.alias("f")
    joined = s.join(f, (F.col("s.report_date") == F.col("f.report_date"))
                    & F.col("s.segment").eqNullSafe(F.col("f.segment")), "full")
    recomputed = F.coalesce(F.col("f.active_subscribers"), F.lit(0)).cast("long")
    status = (F.when(F.col("s.stored_rows").isNull(), "missing")
              .when(F.col("s.stored_rows") > 1, "duplicated")
              .when((F.col("s.stored_value") != recomputed) | (F.col("s.stored_low") != recomputed), "differs")
              .otherwise("ok"))
    return joined.select(
        F.coalesce(F.col("s.report_date"), F.col("f.report_date")).alias("report_date"),
        F.when(F.col("s.stored_rows").isNotNull(), F.col("s.segment")).otherwise(F.col("f.segment")).alias("segment"),
        F.coalesce(F.col("s.stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        F.col("s.stored_value").alias("stored_value"), recomputed.alias("recomputed"), status.alias("status"))


def report_target_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the stored daily report (``daily_active_history``) against usage."""
    usage, subs = _usage_and_register(spark, folder)
    return audit_report_target(read_table(spark, folder, "daily_active_history"), usage, subs)


REPORT_TARGET_AUDIT_SQL = """
WITH span AS (SELECT MIN(report_date) AS lo, MAX(report_date) AS hi FROM daily_active_history),
s AS (SELECT report_date, segment, COUNT(*) AS stored_rows, MAX(active_subscribers) AS stored_value,
             MIN(active_subscribers) AS stored_low
      FROM daily_active_history GROUP BY 1, 2),
f AS (SELECT CAST(u.event_time AS DATE) AS report_date, sb.segment, COUNT(DISTINCT u.subscriber_id) AS n
      FROM usage_records u JOIN subscribers sb ON sb.subscriber_id = u.subscriber_id, span
      WHERE CAST(u.event_time AS DATE) BETWEEN span.lo AND span.hi GROUP BY 1, 2)
SELECT COALESCE(s.report_date, f.report_date) AS report_date,
       CASE WHEN s.stored_rows IS NOT NULL THEN s.segment ELSE f.segment END AS segment,
       COALESCE(s.stored_rows, 0) AS stored_rows, s.stored_value, COALESCE(f.n, 0) AS recomputed,
       CASE WHEN s.stored_rows IS NULL THEN 'missing' WHEN s.stored_rows > 1 THEN 'duplicated'
            WHEN s.stored_value <> COALESCE(f.n, 0) OR s.stored_low <> COALESCE(f.n, 0) THEN 'differs'
            ELSE 'ok' END AS status
FROM s FULL JOIN f ON s.report_date = f.report_date AND s.segment IS NOT DISTINCT FROM f.segment
"""
