"""A running balance for every prepaid line: top-ups in, usage charges out, day by day.

The ledger has one row per line and day with a movement. A run adds what was
delivered since the last one: it finds the first day that changes for each
line, takes the stored balance before that day as its opening balance, and
writes the line's days from there on again. Days before stay as they are, and
lines without news are not touched.

Each run writes under its own number, and readers take every day of a line
from the newest run, so a run that is repeated replaces only its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.functions.usage import event_date
from subscriber_reports.operators.activity import dedupe_records, first_delivery_sql, valid_usage
from subscriber_reports.session import fresh_path, shared_dir
from subscriber_reports.sources.tables import USAGE_RECORDS, read_table
from subscriber_reports.streaming.changelog import latest_per_key, read_changelog, write_batch

MONEY = T.DecimalType(18, 4)
LEDGER = T.StructType([T.StructField("subscriber_id", T.LongType()), T.StructField("day", T.DateType()),
                       *[T.StructField(name, MONEY) for name in ("topped_up", "charged", "balance")]])
_SEEN = T.StructType([T.StructField("record_id", T.LongType())])
_LINE_DAY = ["subscriber_id", "day"]


def _money(amount: Column) -> Column:
    return F.coalesce(amount.cast(MONEY), F.lit(0).cast(MONEY))


def _per_day(movements: DataFrame) -> DataFrame:
    return movements.groupBy(*_LINE_DAY).agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("topped_up", "charged")])


def movements(records: DataFrame, topups: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``subscriber_id, day, topped_up, charged`` of prepaid lines; only successful top-ups count.

    Movements are summed per line and day before they meet the register.
    """
    none = F.lit(0).cast(MONEY)
    charged = records.select("subscriber_id", event_date().alias("day"), none.alias("topped_up"), _money(F.col("charge")).alias("charged"))
    paid = topups.where("status = 'ok'").select("subscriber_id", F.to_date("topup_time").alias("day"),
                                                _money(F.col("amount")).alias("topped_up"), none.alias("charged"))
    prepaid = subscribers.where("segment = 'PREPAID'").select("subscriber_id")
    return _per_day(charged.unionByName(paid)).join(prepaid, "subscriber_id", "left_semi")


def read_balances(spark: SparkSession, target: str) -> DataFrame:
    """The ledger as the runs so far left it."""
    return latest_per_key(spark, f"{target}/ledger", LEDGER, _LINE_DAY)


def update_balances(usage: DataFrame, topups: DataFrame, subscribers: DataFrame, target: str, run: int) -> None:
    """Enter newly delivered usage and top-ups; runs are numbered upwards, in the order of delivery.

    A record counts once, by its first delivery for a known line, whichever
    run brought it. Top-ups must not be delivered twice.
    """
    spark = usage.sparkSession
    shared_dir(spark)
    valid = valid_usage(usage)
    unknown = (valid.select("subscriber_id").distinct()
               .join(subscribers.select("subscriber_id"), "subscriber_id", "left_anti"))
    seen = read_changelog(spark, f"{target}/records", _SEEN).where(F.col("batch_id") < run).select("record_id")
    records = (dedupe_records(valid.join(unknown, "subscriber_id", "left_anti"), USAGE_RECORDS.fieldNames())
               .join(seen, "record_id", "left_anti").select("record_id", "subscriber_id", "event_time", "charge").checkpoint())
    new = movements(records, topups, subscribers).checkpoint()

    changed = new.groupBy("subscriber_id").agg(F.min("day").alias("since"))
    stored = read_changelog(spark, f"{target}/ledger", LEDGER).where(F.col("batch_id") < run)
    newest = F.row_number().over(Window.partitionBy(*_LINE_DAY).orderBy(F.desc("batch_id")))
    stored = stored.join(changed, "subscriber_id").withColumn("n", newest).where("n = 1")
    opening = (stored.where("day < since").groupBy("subscriber_id").agg(F.max_by("balance", "day").alias("opening")))
    days = _per_day(stored.where("day >= since").select(*new.columns).unionByName(new))
    # A line has one row per day here, however many records it has.
    so_far = F.sum(F.col("topped_up") - F.col("charged")).over(
        Window.partitionBy("subscriber_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ledger = (days.withColumn("moved", so_far).join(opening, "subscriber_id", "left")
              .withColumn("balance", (F.coalesce("opening", F.lit(0).cast(MONEY)) + F.col("moved")).cast(MONEY)))
    write_batch(ledger.select(*LEDGER.fieldNames()), run, f"{target}/ledger")
    write_batch(records.select("record_id"), run, f"{target}/records")


def prepaid_balance_job(spark: SparkSession, folder: str, split: str = "2024-03-01") -> DataFrame:
    """Keep the ledger of ``folder`` in two runs, before and after ``split``, and read it back."""
    target = fresh_path(spark, "prepaid-balance")
    usage, topups, subscribers = (read_table(spark, folder, t) for t in ("usage_records", "topups", "subscribers"))
    at = F.lit(split).cast("timestamp_ntz")
    for run, first in enumerate((True, False)):
        update_balances(usage.where((F.col("loaded_at") < at) == first), topups.where((F.col("topup_time") < at) == first),
                        subscribers, target, run)
    return read_balances(spark, target)


_KNOWN = "event_time IS NOT NULL AND subscriber_id IN (SELECT subscriber_id FROM subscribers)"

PREPAID_BALANCE_SQL = f"""
WITH r AS ({first_delivery_sql(_KNOWN, USAGE_RECORDS.fieldNames()[1:])}),
m AS (
  SELECT subscriber_id, CAST(event_time AS DATE) AS day, 0::DECIMAL(18, 4) AS topped_up,
         COALESCE(charge::DECIMAL(18, 4), 0) AS charged FROM r
  UNION ALL
  SELECT subscriber_id, CAST(topup_time AS DATE), amount::DECIMAL(18, 4), 0 FROM topups WHERE status = 'ok'),
d AS (SELECT subscriber_id, day, SUM(topped_up) AS topped_up, SUM(charged) AS charged FROM m
      WHERE subscriber_id IN (SELECT subscriber_id FROM subscribers WHERE segment = 'PREPAID') GROUP BY 1, 2)
SELECT subscriber_id, day, topped_up, charged,
       SUM(topped_up - charged) OVER (PARTITION BY subscriber_id ORDER BY day) AS balance
FROM d
"""
