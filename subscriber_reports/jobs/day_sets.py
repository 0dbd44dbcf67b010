"""Each day's active subscribers kept as compact sets, from which any look-back is counted.

A set is a bitmap with one bit per subscriber, cut into buckets of 32,768
ids. Joining sets is a bitwise OR and counting one a bit count, so the
subscribers active in any run of days are counted exactly, without usage and
without listing subscribers again.

A delivery of usage changes the sets of the days it has records for: these
are merged with what is stored and written under the delivery's number, and
readers take each day from its newest delivery. Nothing that a reader uses is
overwritten, and a delivery that is run again replaces only its own sets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.operators.activity import activity_days, as_date
from subscriber_reports.session import fresh_path, shared_dir
from subscriber_reports.sources.tables import read_table
from subscriber_reports.streaming.changelog import read_changelog, write_batch

DAY_SETS = T.StructType([T.StructField("activity_date", T.DateType()), T.StructField("segment", T.StringType()),
                         T.StructField("bucket", T.LongType()), T.StructField("bits", T.BinaryType())])
_SET = ["activity_date", "segment", "bucket"]


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` by ``keys`` over all shuffle partitions.

    Bitmaps take far less room in a shuffle than in memory. Partitions that
    look small there are therefore not put together into one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def day_sets(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``activity_date, segment, bucket, bits``: who was active on each day, by segment.

    Subscribers are dealt out by set before bits are set, so a task sends a
    few bytes per subscriber and not a 4 kB bitmap per set.
    """
    days = activity_days(usage, subscribers, dims=["segment"])
    return (_dealt(days.withColumn("bucket", F.bitmap_bucket_number("subscriber_id")), *_SET).groupBy(*_SET)
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("subscriber_id")).alias("bits")))


def _stored(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The sets of each day as its newest delivery left them, of all deliveries or those before one."""
    rows = read_changelog(spark, target, DAY_SETS)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    newest = rows.groupBy("activity_date").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["activity_date", "batch_id"]).select(*DAY_SETS.fieldNames())


def add_delivery(usage: DataFrame, subscribers: DataFrame, target: str, delivery: int) -> None:
    """Add the activity of newly delivered usage to the stored sets; deliveries are numbered upwards."""
    shared_dir(usage.sparkSession)
    new = day_sets(usage, subscribers).checkpoint()
    earlier = _stored(usage.sparkSession, target, delivery).join(
        new.select("activity_date").distinct(), "activity_date", "left_semi")
    merged = _dealt(new.unionByName(earlier), *_SET).groupBy(*_SET).agg(F.bitmap_or_agg("bits").alias("bits"))
    write_batch(merged, delivery, target)


def read_day_sets(spark: SparkSession, target: str) -> DataFrame:
    """One set per day, segment and bucket."""
    return _stored(spark, target)


def lookback_counts(sets: DataFrame, start: dt.date | str, end: dt.date | str, longest: int = 30) -> DataFrame:
    """``report_date, lookback_days, segment, active_subscribers`` for look-backs of 1 to ``longest`` days.

    Each bucket of subscribers is counted by itself: for every report date
    one window per look-back joins the sets of its days. Groups with nobody
    active are absent.
    """
    start, end = as_date(start), as_date(end)
    day, widths = F.unix_date("activity_date"), range(1, longest + 1)
    stored = (sets.where(F.col("activity_date").between(F.lit(start - dt.timedelta(days=longest - 1)), F.lit(end)))
              .select("segment", "bucket", day.alias("day"), "bits", F.lit(None).cast("date").alias("report_date")))
    dates = (stored.select("segment", "bucket").distinct()
             .withColumn("report_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
             .select("segment", "bucket", F.unix_date("report_date").alias("day"),
                     F.lit(None).cast("binary").alias("bits"), "report_date"))
    by_day = Window.partitionBy("segment", "bucket").orderBy("day")
    joined = [F.bitmap_count(F.bitmap_or_agg(F.coalesce("bits", F.lit(b""))).over(by_day.rangeBetween(1 - n, 0)))
              for n in widths]
    counted = (_dealt(stored.unionByName(dates), "segment", "bucket")
               .select("segment", "report_date", F.array(*joined).alias("counts")))
    return (counted.where("report_date is not null")
            .select("segment", "report_date", F.posexplode("counts").alias("n", "active"))
            .groupBy("report_date", (F.col("n") + 1).alias("lookback_days"), "segment")
            .agg(F.sum("active").alias("active_subscribers")).where("active_subscribers > 0")
            .select("report_date", "lookback_days", "segment", "active_subscribers"))


def active_day_sets_job(spark: SparkSession, folder: str, start: str = "2024-02-01", end: str = "2024-03-31",
                        longest: int = 30, split: str = "2024-03-01") -> DataFrame:
    """Store the day sets of ``folder`` in two deliveries, by load time, and count every look-back from them."""
    target = fresh_path(spark, "day-sets")
    usage, subscribers = read_table(spark, folder, "usage_records"), read_table(spark, folder, "subscribers")
    first = F.col("loaded_at") < F.lit(split).cast("timestamp_ntz")
    for delivery, rows in enumerate((usage.where(first), usage.where(~first))):
        add_delivery(rows, subscribers, target, delivery)
    return lookback_counts(read_day_sets(spark, target), start, end, longest)


ACTIVE_DAY_SETS_SQL = """
WITH a AS (
  SELECT DISTINCT u.subscriber_id, s.segment, CAST(u.event_time AS DATE) AS d
  FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id WHERE u.event_time IS NOT NULL),
g AS (  -- how long ago each subscriber was last active, on every report date
  SELECT CAST(DATE '2024-02-01' + INTERVAL (n) DAY AS DATE) AS report_date, a.segment, a.subscriber_id,
         MIN(DATE '2024-02-01' + CAST(n AS INT) - a.d) AS days
  FROM range(60) AS t(n) JOIN a ON DATE '2024-02-01' + CAST(n AS INT) - a.d BETWEEN 0 AND 29 GROUP BY 1, 2, 3)
SELECT report_date, CAST(l AS INT) AS lookback_days, segment, COUNT(*) AS active_subscribers
FROM g JOIN range(1, 31) AS w(l) ON g.days < w.l GROUP BY 1, 2, 3
"""
