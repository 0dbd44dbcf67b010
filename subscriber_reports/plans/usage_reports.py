"""Usage reports: revenue, roaming, cells, rankings, monthly usage, sessions.

Rows sharing a ``record_id`` are one record. Each report applies its
row-level conditions, keeps the first delivery of every record
(``dedupe_records``: earliest load, then smallest file, then smallest
values, so the pick is fixed even where copies disagree) and then
aggregates. Aggregation per subscriber happens before the register join,
so a busy line reaches the join as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_reports.functions.usage import (
    MESSAGE_SERVICES, clean_service, event_date, month_start, normalize_msisdn, switch_of_file)
from subscriber_reports.operators.activity import (
    as_date, dedupe_records, first_delivery_sql, register_columns, valid_usage)
from subscriber_reports.operators.joins import spread_lookup
from subscriber_reports.operators.sessions import sessionize
from subscriber_reports.sources.tables import read_table


# Row-level conditions of activity, as SQL.
_VALID = "subscriber_id IS NOT NULL AND event_time IS NOT NULL"


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def hour_start(ts: Column | str) -> Column:
    """The local timestamp truncated to its hour, as TIMESTAMP_NTZ."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


# -- revenue and volumes -----------------------------------------------------

def daily_revenue_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Records, revenue and refunds per day and service, whatever the subscriber."""
    (usage,) = _tables(spark, folder, "usage_records")
    recs = dedupe_records(usage.where(F.col("event_time").isNotNull() & F.col("service").isNotNull()),
                          ["event_time", "service", "charge"])
    return (recs.groupBy(event_date().alias("report_date"), clean_service().alias("service"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.sum("charge").alias("revenue"),
                 F.count_if(F.col("charge") < 0).alias("n_refunds")))


DAILY_REVENUE_BY_SERVICE_SQL = f"""
WITH r AS ({first_delivery_sql("event_time IS NOT NULL AND service IS NOT NULL",
                               ["event_time", "service", "charge"])})
SELECT CAST(event_time AS DATE) AS report_date, LOWER(TRIM(service)) AS service,
       COUNT(*) AS n_records, SUM(charge) AS revenue, COUNT(*) FILTER (WHERE charge < 0) AS n_refunds
FROM r GROUP BY 1, 2
"""


def roaming_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers, records and charges of roaming records per day."""
    usage, subs = _tables(spark, folder, "usage_records", "subscribers")
    recs = dedupe_records(valid_usage(usage).where(F.col("roaming")), ["subscriber_id", "event_time", "charge"])
    per_sub = (recs.groupBy("subscriber_id", event_date().alias("report_date"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("charge").alias("c")))
    return (per_sub.join(register_columns(subs), "subscriber_id")
            .groupBy("report_date")
            .agg(F.count(F.lit(1)).alias("roaming_subscribers"), F.sum("n").alias("roaming_records"),
                 F.sum("c").alias("roaming_charge")))


ROAMING_DAILY_REPORT_SQL = f"""
WITH r AS ({first_delivery_sql(_VALID + " AND roaming", ["subscriber_id", "event_time", "charge"])})
SELECT CAST(event_time AS DATE) AS report_date, COUNT(DISTINCT subscriber_id) AS roaming_subscribers,
       COUNT(*) AS roaming_records, SUM(charge) AS roaming_charge
FROM r WHERE subscriber_id IN (SELECT subscriber_id FROM subscribers) GROUP BY 1
"""


def cell_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct subscribers per known cell and hour."""
    usage, cells = _tables(spark, folder, "usage_records", "cell_sites")
    known = cells.select("cell_id")
    rows = usage.where(F.col("event_time").isNotNull() & F.col("cell_id").isNotNull()) \
        .join(known, "cell_id", "left_semi")
    recs = dedupe_records(rows, ["cell_id", "event_time", "subscriber_id"])
    return (recs.groupBy("cell_id", hour_start("event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("subscriber_id").alias("n_subscribers")))


CELL_HOURLY_LOAD_SQL = f"""
WITH r AS ({first_delivery_sql("event_time IS NOT NULL AND cell_id IN (SELECT cell_id FROM cell_sites)",
                               ["cell_id", "event_time", "subscriber_id"])})
SELECT cell_id, date_trunc('hour', event_time) AS hour, COUNT(*) AS n_records,
       COUNT(DISTINCT subscriber_id) AS n_subscribers
FROM r GROUP BY 1, 2
"""


def top_cells_per_region(spark: SparkSession, folder: str, top_n: int = 5) -> DataFrame:
    """The cells serving the most distinct subscribers in each region."""
    usage, cells = _tables(spark, folder, "usage_records", "cell_sites")
    regions = cells.select("cell_id", "region_code")
    pairs = (usage.where(F.col("cell_id").isNotNull() & F.col("subscriber_id").isNotNull())
             .select("cell_id", "subscriber_id").join(regions, "cell_id").distinct())
    per_cell = pairs.groupBy("region_code", "cell_id").agg(F.count(F.lit(1)).alias("n_subscribers"))
    order = Window.partitionBy("region_code").orderBy(F.desc("n_subscribers"), F.asc("cell_id"))
    return (per_cell.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
            .select("region_code", "rank", "cell_id", "n_subscribers"))


TOP_CELLS_PER_REGION_SQL = """
WITH p AS (
  SELECT c.region_code, u.cell_id, COUNT(DISTINCT u.subscriber_id) AS n_subscribers
  FROM usage_records u JOIN cell_sites c ON c.cell_id = u.cell_id
  WHERE u.subscriber_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY region_code ORDER BY n_subscribers DESC, cell_id) AS INTEGER) AS rank FROM p)
SELECT region_code, rank, cell_id, n_subscribers FROM r WHERE rank <= 5
"""


def top_subscribers_by_charge(spark: SparkSession, folder: str, start: str = "2024-02-01",
                              end: str = "2024-02-29", top_n: int = 10) -> DataFrame:
    """The subscribers with the highest usage charges in a period, per segment.

    The rank filter lets Spark keep only the best ``top_n`` rows per segment
    in each task before the shuffle (a partial window group limit).
    """
    usage, subs = _tables(spark, folder, "usage_records", "subscribers")
    recs = dedupe_records(valid_usage(usage, as_date(start), as_date(end)), ["subscriber_id", "charge"])
    totals = recs.groupBy("subscriber_id").agg(F.sum("charge").alias("total_charge"))
    ranked = totals.join(register_columns(subs, ["segment"]), "subscriber_id")
    order = Window.partitionBy("segment").orderBy(F.desc_nulls_last("total_charge"), F.asc("subscriber_id"))
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
            .select("segment", "rank", "subscriber_id", "total_charge"))


TOP_SUBSCRIBERS_BY_CHARGE_SQL = f"""
WITH r AS ({first_delivery_sql(_VALID + " AND CAST(event_time AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'",
                               ["subscriber_id", "charge"])}),
t AS (SELECT r.subscriber_id, s.segment, SUM(r.charge) AS total_charge
      FROM r JOIN subscribers s ON s.subscriber_id = r.subscriber_id GROUP BY 1, 2),
k AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY segment ORDER BY total_charge DESC NULLS LAST, subscriber_id) AS INTEGER) AS rank FROM t)
SELECT segment, rank, subscriber_id, total_charge FROM k WHERE rank <= 10
"""


def _per_subscriber_month(usage: DataFrame, cols: list[str]) -> DataFrame:
    recs = dedupe_records(valid_usage(usage), ["subscriber_id", "event_time", *cols])
    return recs.withColumn("month", month_start(event_date()))


def subscriber_monthly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Voice minutes, messages, data volume, charges and active days per subscriber and month."""
    usage, subs = _tables(spark, folder, "usage_records", "subscribers")
    recs = _per_subscriber_month(usage, ["service", "duration_s", "volume_kb", "charge"]) \
        .withColumn("svc", clean_service())
    zero = F.lit(0)
    per = (recs.groupBy("subscriber_id", "month").agg(
        (F.coalesce(F.sum(F.when((F.col("svc") == "voice") & (F.col("duration_s") > 0), F.col("duration_s"))),
                    zero) / 60.0).alias("voice_minutes"),
        F.count_if(F.col("svc").isin(*MESSAGE_SERVICES)).alias("messages"),
        (F.coalesce(F.sum(F.when(F.col("svc") == "data", F.col("volume_kb"))), zero) / 1024.0).alias("data_mb"),
        F.coalesce(F.sum("charge"), F.lit(0.0)).alias("charge"),
        F.count_distinct(event_date()).cast("int").alias("active_days")))
    return per.join(register_columns(subs), "subscriber_id", "left_semi")


SUBSCRIBER_MONTHLY_USAGE_SQL = f"""
WITH d AS ({first_delivery_sql(_VALID, ["subscriber_id", "event_time", "service", "duration_s", "volume_kb", "charge"])}),
r AS (SELECT *, LOWER(TRIM(service)) AS svc FROM d WHERE subscriber_id IN (SELECT subscriber_id FROM subscribers))
SELECT subscriber_id, CAST(date_trunc('month', event_time) AS DATE) AS month,
       COALESCE(SUM(duration_s) FILTER (WHERE svc = 'voice' AND duration_s > 0), 0) / 60.0 AS voice_minutes,
       COUNT(*) FILTER (WHERE svc IN ('sms', 'mms')) AS messages,
       COALESCE(SUM(volume_kb) FILTER (WHERE svc = 'data'), 0) / 1024.0 AS data_mb,
       COALESCE(SUM(charge), 0.0) AS charge,
       CAST(COUNT(DISTINCT CAST(event_time AS DATE)) AS INTEGER) AS active_days
FROM r GROUP BY 1, 2
"""


def monthly_arpu_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, active subscribers and revenue per active subscriber, per month and segment."""
    usage, subs = _tables(spark, folder, "usage_records", "subscribers")
    per_sub = (_per_subscriber_month(usage, ["charge"])
               .groupBy("subscriber_id", "month").agg(F.sum("charge").alias("revenue")))
    return (per_sub.join(register_columns(subs, ["segment"]), "subscriber_id")
            .groupBy("month", "segment")
            .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("active"))
            .withColumn("arpu", F.col("revenue") / F.col("active")))


MONTHLY_ARPU_BY_SEGMENT_SQL = f"""
WITH r AS ({first_delivery_sql(_VALID, ["subscriber_id", "event_time", "charge"])})
SELECT CAST(date_trunc('month', r.event_time) AS DATE) AS month, s.segment,
       SUM(r.charge) AS revenue, COUNT(DISTINCT r.subscriber_id) AS active,
       SUM(r.charge) / COUNT(DISTINCT r.subscriber_id) AS arpu
FROM r JOIN subscribers s ON s.subscriber_id = r.subscriber_id
GROUP BY 1, 2
"""


def data_allowance_overage(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber months whose data use exceeds the tariff plan's allowance."""
    usage, subs, plans = _tables(spark, folder, "usage_records", "subscribers", "tariff_plans")
    used = (_per_subscriber_month(usage, ["service", "volume_kb"])
            .where(clean_service() == "data")
            .groupBy("subscriber_id", "month").agg((F.sum("volume_kb") / 1024.0).alias("used_mb")))
    allowance = (plans.where(F.col("data_mb").isNotNull())
                                   .select("tariff_code", F.col("data_mb").alias("allowance_mb")))
    return (used.join(register_columns(subs, ["tariff_code"]), "subscriber_id")
            .join(allowance, "tariff_code")
            .where(F.col("used_mb") > F.col("allowance_mb"))
            .select("subscriber_id", "month", "tariff_code", "used_mb", "allowance_mb",
                    (F.col("used_mb") - F.col("allowance_mb")).alias("overage_mb")))


DATA_ALLOWANCE_OVERAGE_SQL = f"""
WITH r AS ({first_delivery_sql(_VALID, ["subscriber_id", "event_time", "service", "volume_kb"])}),
m AS (SELECT subscriber_id, CAST(date_trunc('month', event_time) AS DATE) AS month,
             SUM(volume_kb) / 1024.0 AS used_mb FROM r WHERE LOWER(TRIM(service)) = 'data' GROUP BY 1, 2)
SELECT m.subscriber_id, m.month, s.tariff_code, m.used_mb, p.data_mb AS allowance_mb,
       m.used_mb - p.data_mb AS overage_mb
FROM m JOIN subscribers s ON s.subscriber_id = m.subscriber_id
JOIN tariff_plans p ON p.tariff_code = s.tariff_code
WHERE p.data_mb IS NOT NULL AND m.used_mb > p.data_mb
"""


def hour_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records and subscribers per segment, weekday (1 = Monday) and hour."""
    usage, subs = _tables(spark, folder, "usage_records", "subscribers")
    recs = dedupe_records(valid_usage(usage), ["subscriber_id", "event_time"])
    per_sub = (recs.groupBy("subscriber_id", (F.weekday("event_time") + 1).alias("weekday"),
                            F.hour("event_time").alias("hour"))
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_sub.join(register_columns(subs, ["segment"]), "subscriber_id")
            .groupBy("segment", "weekday", "hour")
            .agg(F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_subscribers")))


HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH d AS ({first_delivery_sql(_VALID, ["subscriber_id", "event_time"])}),
r AS (SELECT d.*, s.segment FROM d JOIN subscribers s ON s.subscriber_id = d.subscriber_id)
SELECT segment, CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,
       COUNT(*) AS n_records, COUNT(DISTINCT subscriber_id) AS n_subscribers
FROM r GROUP BY 1, 2, 3
"""


# -- traffic shape and delivery ----------------------------------------------

def hot_subscriber_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's rows taken by the busiest subscriber (ties: smaller id)."""
    (usage,) = _tables(spark, folder, "usage_records")
    per_sub = (valid_usage(usage).groupBy(event_date().alias("report_date"), "subscriber_id")
               .agg(F.count(F.lit(1)).alias("n")))
    top = F.max(F.struct(F.col("n"), (-F.col("subscriber_id")).alias("neg_id")))
    return (per_sub.groupBy("report_date").agg(F.sum("n").alias("n_rows"), top.alias("top"))
            .select("report_date", "n_rows", (-F.col("top.neg_id")).alias("top_subscriber_id"),
                    F.col("top.n").alias("top_rows"),
                    (F.col("top.n") / F.col("n_rows")).alias("top_share")))


HOT_SUBSCRIBER_SHARE_SQL = """
WITH p AS (
  SELECT CAST(event_time AS DATE) AS report_date, subscriber_id, COUNT(*) AS n
  FROM usage_records WHERE event_time IS NOT NULL AND subscriber_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY report_date ORDER BY n DESC, subscriber_id) AS rk,
             SUM(n) OVER (PARTITION BY report_date) AS n_rows FROM p)
SELECT report_date, CAST(n_rows AS BIGINT) AS n_rows, subscriber_id AS top_subscriber_id, n AS top_rows,
       n / CAST(n_rows AS DOUBLE) AS top_share
FROM k WHERE rk = 1
"""


def load_lag_by_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lag of usage rows per switch and load day."""
    (usage,) = _tables(spark, folder, "usage_records")
    lag = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("loaded_at")) / 1e6
    rows = usage.where(F.col("event_time").isNotNull()).select(
        switch_of_file().alias("switch"), F.to_date("loaded_at").alias("load_date"), lag.alias("lag"))
    return (rows.groupBy("switch", "load_date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("lag").alias("avg_lag_s"),
                 F.max("lag").alias("max_lag_s"), F.count_if(F.col("lag") > 86400).alias("n_late_1d")))


LOAD_LAG_BY_SWITCH_SQL = """
WITH r AS (
  SELECT regexp_extract(source_file, 'cdr_([^_]*)_', 1) AS switch, CAST(loaded_at AS DATE) AS load_date,
         date_diff('microsecond', event_time, loaded_at) / 1e6 AS lag
  FROM usage_records WHERE event_time IS NOT NULL)
SELECT switch, load_date, COUNT(*) AS n_rows, AVG(lag) AS avg_lag_s, MAX(lag) AS max_lag_s,
       COUNT(*) FILTER (WHERE lag > 86400) AS n_late_1d
FROM r GROUP BY 1, 2
"""


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, records, records seen more than once, exact repeats.

    Whole rows are grouped first (repeats collapse map-side), then per
    (file, record). A record's total rows come from a partial aggregate
    joined back, rather than a window, so a record delivered in a great
    many files never lands in one task.
    """
    (usage,) = _tables(spark, folder, "usage_records")
    whole = usage.groupBy(*usage.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_file_record = (whole.groupBy("source_file", "record_id")
                       .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    totals = per_file_record.groupBy("record_id").agg(F.sum("rows").alias("total"))
    return (per_file_record.join(totals, "record_id")
            .groupBy("source_file")
            .agg(F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
                 F.count_if(F.col("total") > 1).alias("n_shared"),
                 F.sum(F.col("rows") - F.col("distinct_rows")).alias("n_exact_repeats")))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH t AS (SELECT record_id, COUNT(*) AS total FROM usage_records GROUP BY 1),
f AS (SELECT source_file, COUNT(*) AS n_rows, COUNT(DISTINCT record_id) AS n_records
      FROM usage_records GROUP BY 1),
sh AS (SELECT u.source_file, COUNT(DISTINCT u.record_id) AS n_shared
       FROM usage_records u JOIN t ON t.record_id = u.record_id WHERE t.total > 1 GROUP BY 1),
d AS (SELECT source_file, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM usage_records) GROUP BY 1)
SELECT f.source_file, f.n_rows, f.n_records, COALESCE(sh.n_shared, 0) AS n_shared,
       f.n_rows - d.n_distinct AS n_exact_repeats
FROM f JOIN d ON d.source_file = f.source_file LEFT JOIN sh ON sh.source_file = f.source_file
"""


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct values whose references do not resolve, one row per check.

    One scan of usage gives both of its references; each is counted per value
    before the lookup, so a value that many rows share is looked up once.
    """
    usage, subs, cells, plans = _tables(spark, folder, "usage_records", "subscribers", "cell_sites",
                                        "tariff_plans")

    def reference(kind: str, key: str) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("value"))

    used = (usage.select(F.inline(F.array(reference("subscriber", "subscriber_id"), reference("cell", "cell_id"))))
            .unionByName(subs.select(F.inline(F.array(reference("tariff", "tariff_code")))))
            .groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n")))
    known = (subs.select(F.inline(F.array(reference("subscriber", "subscriber_id"))))
             .unionByName(cells.select(F.inline(F.array(reference("cell", "cell_id")))))
             .unionByName(plans.select(F.inline(F.array(reference("tariff", "tariff_code")))))
             .distinct().withColumn("known", F.lit(True)))
    # NULL matches nothing, so it stays here beside the unknown values. An anti join would be
    # planned before the counting, on all rows.
    unresolved = used.join(known, ["kind", "value"], "left").where(F.col("known").isNull())

    def check(name: str, kind: str, null: bool) -> F.Column:
        hit = (F.col("kind") == kind) & (F.col("value").isNull() == F.lit(null))
        return F.struct(F.lit(name).alias("check"), F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_rows"),
                        F.count(F.when(hit, F.col("value"))).alias("n_values"))

    return unresolved.agg(F.array(
        check("null_subscriber", "subscriber", True), check("unknown_subscriber", "subscriber", False),
        check("null_cell", "cell", True), check("unknown_cell", "cell", False),
        check("unknown_tariff", "tariff", False)).alias("checks")).select(F.inline("checks"))


ORPHAN_REFERENCE_REPORT_SQL = """
SELECT 'null_subscriber' AS "check", COUNT(*) AS n_rows, 0 AS n_values
FROM usage_records WHERE subscriber_id IS NULL
UNION ALL
SELECT 'unknown_subscriber', COUNT(*), COUNT(DISTINCT u.subscriber_id)
FROM usage_records u WHERE u.subscriber_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.subscriber_id = u.subscriber_id)
UNION ALL
SELECT 'null_cell', COUNT(*), 0 FROM usage_records WHERE cell_id IS NULL
UNION ALL
SELECT 'unknown_cell', COUNT(*), COUNT(DISTINCT u.cell_id)
FROM usage_records u WHERE u.cell_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cell_sites c WHERE c.cell_id = u.cell_id)
UNION ALL
SELECT 'unknown_tariff', COUNT(*), COUNT(DISTINCT s.tariff_code)
FROM subscribers s WHERE s.tariff_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tariff_plans p WHERE p.tariff_code = s.tariff_code)
"""


# -- counterparties and sessions ---------------------------------------------

def number_directory(subscribers: DataFrame) -> DataFrame:
    """``msisdn -> peer_subscriber_id``, one subscriber per number (the smallest id)."""
    return subscribers.groupBy("msisdn").agg(F.min("subscriber_id").alias("peer_subscriber_id"))


def msisdn_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Counterparty numbers as plain digits, matched to subscribers where in-network.

    Rows whose number normalises to NULL ('', 'anonymous') skip the join, so
    they never pile up in the one shuffle partition NULL keys hash to. The
    lookup holds only numbers that occur in usage and in the register; it
    is looked up with each number's rows spread over several tasks, because
    a short code dialled by everyone would otherwise fill one.
    """
    usage, subs = _tables(spark, folder, "usage_records", "subscribers")
    rows = (usage.where(F.col("other_party").isNotNull())
            .select("record_id", "other_party", normalize_msisdn("other_party").alias("normalized")))
    dialled = rows.select("normalized").where(F.col("normalized").isNotNull()).distinct()
    directory = dialled.join(number_directory(subs).withColumnRenamed("msisdn", "normalized"), "normalized")
    matched = spread_lookup(rows.where(F.col("normalized").isNotNull()), directory, "normalized", "record_id")
    unmatched = rows.where(F.col("normalized").isNull()) \
        .withColumn("peer_subscriber_id", F.lit(None).cast("long"))
    return matched.unionByName(unmatched).select("record_id", "other_party", "normalized",
                                                 "peer_subscriber_id")


NORMALIZED_NUMBER_SQL = ("NULLIF(regexp_replace(regexp_replace(other_party, '[^0-9]', '', 'g'), "
                         "'^00', ''), '')")

MSISDN_NORMALIZE_SQL = f"""
WITH r AS (SELECT record_id, other_party, {NORMALIZED_NUMBER_SQL} AS normalized
           FROM usage_records WHERE other_party IS NOT NULL),
d AS (SELECT msisdn, MIN(subscriber_id) AS peer_subscriber_id FROM subscribers GROUP BY 1)
SELECT r.record_id, r.other_party, r.normalized, d.peer_subscriber_id
FROM r LEFT JOIN d ON d.msisdn = r.normalized
"""


def call_pairs(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``caller_id, callee_id, n_calls, n_messages, talk_seconds`` inside the network.

    Records are first summed per (caller, dialled number), which turns a
    busy line or a popular number into one row per pair before the number is
    looked up in the register.
    """
    svc = clean_service()
    recs = dedupe_records(
        valid_usage(usage).where((F.col("direction") == "out") & svc.isin("voice", "sms", "mms")
                                 & F.col("other_party").isNotNull()),
        ["subscriber_id", "event_time", "service", "other_party", "duration_s"])
    per_number = (recs.select(F.col("subscriber_id").alias("caller_id"),
                              normalize_msisdn("other_party").alias("normalized"),
                              clean_service().alias("svc"), "duration_s")
                  .where(F.col("normalized").isNotNull())
                  .groupBy("caller_id", "normalized")
                  .agg(F.count_if(F.col("svc") == "voice").alias("n_calls"),
                       F.count_if(F.col("svc").isin(*MESSAGE_SERVICES)).alias("n_messages"),
                       F.coalesce(F.sum(F.when(F.col("duration_s") > 0, F.col("duration_s"))),
                                  F.lit(0)).cast("long").alias("talk_seconds")))
    directory = number_directory(subscribers).select(
        F.col("msisdn").alias("normalized"), F.col("peer_subscriber_id").alias("callee_id"))
    callers = subscribers.select(F.col("subscriber_id").alias("caller_id"))
    return (spread_lookup(per_number, directory, "normalized", "caller_id").where("callee_id is not null")
            .join(callers, "caller_id", "left_semi")
            .groupBy("caller_id", "callee_id")
            .agg(F.sum("n_calls").alias("n_calls"), F.sum("n_messages").alias("n_messages"),
                 F.sum("talk_seconds").alias("talk_seconds")))


def in_network_call_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Who calls or messages whom inside the network, with counts and talk time."""
    usage, subs = _tables(spark, folder, "usage_records", "subscribers")
    return call_pairs(usage, subs)


IN_NETWORK_CALL_PAIRS_SQL = f"""
WITH f AS ({first_delivery_sql(_VALID + " AND direction = 'out' AND other_party IS NOT NULL"
                               " AND LOWER(TRIM(service)) IN ('voice', 'sms', 'mms')",
                               ["subscriber_id", "event_time", "service", "other_party", "duration_s"])}),
r AS (SELECT subscriber_id, LOWER(TRIM(service)) AS svc, duration_s, {NORMALIZED_NUMBER_SQL} AS normalized
      FROM f WHERE subscriber_id IN (SELECT subscriber_id FROM subscribers)),
d AS (SELECT msisdn, MIN(subscriber_id) AS callee_id FROM subscribers GROUP BY 1)
SELECT r.subscriber_id AS caller_id, d.callee_id,
       COUNT(*) FILTER (WHERE svc = 'voice') AS n_calls,
       COUNT(*) FILTER (WHERE svc IN ('sms', 'mms')) AS n_messages,
       CAST(COALESCE(SUM(duration_s) FILTER (WHERE duration_s > 0), 0) AS BIGINT) AS talk_seconds
FROM r JOIN d ON d.msisdn = r.normalized
GROUP BY 1, 2
"""


def usage_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each subscriber's activity separated by more than ``gap_minutes``.

    Sessions never mix subscribers, so the register check runs on the
    sessions rather than on every record: the join sees one row per
    session, however busy a line is.
    """
    usage, subs = _tables(spark, folder, "usage_records", "subscribers")
    recs = dedupe_records(valid_usage(usage), ["subscriber_id", "event_time", "service"])
    numbered = sessionize(recs.select("subscriber_id", "record_id", "event_time",
                                      clean_service().alias("svc")), gap_minutes)
    sessions = (numbered.groupBy("subscriber_id", "session_no")
                .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                     F.count(F.lit(1)).alias("n_records"), F.sort_array(F.collect_set("svc")).alias("services"))
                .drop("session_no"))
    return sessions.join(register_columns(subs), "subscriber_id", "left_semi")


USAGE_SESSIONS_SQL = f"""
WITH d AS ({first_delivery_sql(_VALID, ["subscriber_id", "event_time", "service"])}),
r AS (SELECT record_id, subscriber_id, event_time, LOWER(TRIM(service)) AS svc FROM d
      WHERE subscriber_id IN (SELECT subscriber_id FROM subscribers)),
g AS (SELECT *, LAG(event_time) OVER (PARTITION BY subscriber_id ORDER BY event_time, record_id) AS prev FROM r),
n AS (SELECT *, SUM(CASE WHEN prev IS NULL OR event_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY subscriber_id ORDER BY event_time, record_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT subscriber_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end,
       COUNT(*) AS n_records,
       COALESCE(list_sort(list_distinct(list(svc) FILTER (WHERE svc IS NOT NULL))), []) AS services
FROM n GROUP BY subscriber_id, sid
"""


# -- estimates and samples ---------------------------------------------------

def approx_call_duration_quantiles(spark: SparkSession, folder: str, k: int = 2000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of call duration per segment.

    Each subscriber's calls are summarised by a KLL quantile sketch
    (combined map-side, so a busy line is one sketch per task); the
    sketches, one row per subscriber, are joined with the register and
    merged per segment. Memory per sketch is bounded by ``k``; with the
    default the rank error stays well under 1% of the number of calls.
    """
    usage, subs = _tables(spark, folder, "usage_records", "subscribers")
    recs = dedupe_records(valid_usage(usage).where((clean_service() == "voice") & (F.col("duration_s") > 0)),
                          ["subscriber_id", "duration_s"])
    per_sub = recs.groupBy("subscriber_id").agg(
        F.kll_sketch_agg_bigint(F.col("duration_s").cast("long"), k).alias("sketch"),
        F.count(F.lit(1)).alias("n"))
    per_segment = (per_sub.join(register_columns(subs, ["segment"]), "subscriber_id")
                   .groupBy("segment")
                   .agg(F.kll_merge_agg_bigint("sketch", k).alias("sketch"), F.sum("n").alias("n_calls")))
    def quantile(q: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int")

    return per_segment.select("segment", "n_calls", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"),
                              quantile(0.99).alias("p99"))


def approx_heavy_hitter_cells(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Cells carrying at least ``min_share`` of all usage rows that have a cell.

    Per-cell counts are combined map-side (one partial count per cell and
    task), so the counts are exact at the cost of one small shuffle; the
    total is a scalar subquery over the same per-cell counts.
    """
    (usage,) = _tables(spark, folder, "usage_records")
    counts = usage.where(F.col("cell_id").isNotNull()).groupBy("cell_id") \
        .agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(min_share))


def usage_sample_audit(spark: SparkSession, folder: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """A reproducible random sample of records, each kept with probability ``fraction``.

    The draw is a hash of ``record_id`` and the seed, so it does not depend
    on partitioning or file order, every copy of a record gets the same
    draw, and the sample is taken before the deduplication shuffle.
    """
    (usage,) = _tables(spark, folder, "usage_records")
    scale = 1_000_000
    keep = F.pmod(F.xxhash64(F.col("record_id"), F.lit(seed)), F.lit(scale)) < F.lit(int(fraction * scale))
    cols = ["subscriber_id", "event_time", "service", "charge", "source_file", "loaded_at"]
    return dedupe_records(usage.where(keep), cols).select("record_id", *cols)
