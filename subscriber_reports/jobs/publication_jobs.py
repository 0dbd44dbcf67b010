"""Nightly publication of the active-subscriber report, with every published version kept.

Late records change the counts of earlier days. Each night publishes the
days whose counts have changed since they were last published, as their
next version. A run adds one batch of rows, which counts from the moment
its entry is in the log; a run that stops before leaves nothing behind that
readers would see, and the next one starts from the last logged night.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.functions.usage import event_date
from subscriber_reports.operators.activity import ONE_DAY, as_date, midnight, register_columns, valid_usage
from subscriber_reports.session import fresh_path
from subscriber_reports.sinks.versioned import commit_version, read_log
from subscriber_reports.sources.tables import read_table

PUBLISHED = T.StructType([
    T.StructField("report_date", T.DateType()), T.StructField("segment", T.StringType()),
    T.StructField("version", T.IntegerType()), T.StructField("published_on", T.DateType()),
    T.StructField("active_subscribers", T.LongType())])


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Every version published so far."""
    paths = [r.path for r in read_log(spark, target).select("path").collect()]
    return spark.read.schema(PUBLISHED).parquet(*paths) if paths else spark.createDataFrame([], PUBLISHED)


def publish_nights(usage: DataFrame, subscribers: DataFrame, target: str, until: dt.date | str | None = None) -> None:
    """Publish for every night after the last one published, up to ``until`` (default: the latest load date).

    The count of a night covers the usage loaded by its end. All pending
    nights are worked out in one pass, which reads only the days that usage
    loaded since then belongs to: a subscriber counts for a day from the
    night of their first record of that day.
    """
    spark = usage.sparkSession
    done = read_log(spark, target).agg(F.max("note")).first()[0]
    last_load = as_date(until) if until else usage.agg(F.max(F.to_date("loaded_at"))).first()[0]
    if last_load is None or (done and last_load <= as_date(done)):
        return
    loaded = (valid_usage(usage).where(F.col("loaded_at") < midnight(last_load + ONE_DAY))
              .select("subscriber_id", "loaded_at", event_date().alias("report_date")))
    if done:
        fresh = loaded.where(F.col("loaded_at") >= midnight(as_date(done) + ONE_DAY))
        loaded = loaded.join(fresh.select("report_date").distinct(), "report_date", "left_semi")
    joined = (loaded.groupBy("subscriber_id", "report_date").agg(F.to_date(F.min("loaded_at")).alias("published_on"))
              .join(register_columns(subscribers, ["segment"]), "subscriber_id")
              .groupBy("report_date", "segment", "published_on").agg(F.count(F.lit(1)).alias("n")))
    nights = Window.partitionBy("report_date", "segment").orderBy("published_on")
    counts = joined.withColumn("active_subscribers", F.sum("n").over(nights))
    if done:
        counts = counts.where(F.col("published_on") > F.lit(as_date(done)))
    before = read_published(spark, target).groupBy(F.col("report_date").alias("day"), F.col("segment").alias("of")).agg(
        F.max("version").alias("latest"), F.max_by("active_subscribers", "version").alias("known"))
    rows = (counts.join(before, (F.col("report_date") == F.col("day")) & F.col("segment").eqNullSafe(F.col("of")), "left")
            .where(~F.col("active_subscribers").eqNullSafe(F.col("known")))
            .withColumn("version", (F.coalesce("latest", F.lit(0)) + F.row_number().over(nights)).cast("int")))
    commit_version(spark, target, rows.select(*PUBLISHED.fieldNames()), note=last_load.isoformat())


def nightly_report_versions_job(spark: SparkSession, folder: str, stop_after: str = "2024-02-29") -> DataFrame:
    """Publish to a fresh target up to ``stop_after``, resume for the nights after it, and return all versions."""
    target = fresh_path(spark, "published-reports")
    usage, subscribers = read_table(spark, folder, "usage_records"), read_table(spark, folder, "subscribers")
    publish_nights(usage, subscribers, target, stop_after)
    publish_nights(usage, subscribers, target)
    return read_published(spark, target)


NIGHTLY_REPORT_VERSIONS_SQL = """
WITH f AS (
  SELECT CAST(u.event_time AS DATE) AS report_date, s.segment, u.subscriber_id, MIN(CAST(u.loaded_at AS DATE)) AS night
  FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
  WHERE u.event_time IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT report_date, segment, night, COUNT(*) AS n FROM f GROUP BY 1, 2, 3)
SELECT report_date, segment, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, night AS published_on,
       CAST(SUM(n) OVER w AS BIGINT) AS active_subscribers
FROM c WINDOW w AS (PARTITION BY report_date, segment ORDER BY night)
"""
