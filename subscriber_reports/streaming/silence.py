"""Alerts for lines that fall silent, from a stream of usage.

The stream keeps the set of activity days of every line and writes a line's
days again whenever a batch adds one. Alerts are what these days say at the
moment: a record that arrives late fills a gap, and with it goes the alert.
No alert depends on the order of arrival, and a batch that runs again after
a restart writes what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.functions.usage import event_date
from subscriber_reports.operators.activity import valid_usage
from subscriber_reports.streaming.changelog import latest_per_key, write_batch
from subscriber_reports.streaming.jobs import run_available

LINE_DAYS = T.StructType([T.StructField("subscriber_id", T.LongType()),
                          T.StructField("days", T.ArrayType(T.DateType()))])


def stream_line_days(usage: DataFrame, subscribers: DataFrame, checkpoint: str, sink: str) -> None:
    """Keep the activity days of every known line up to date as usage files arrive.

    State holds one date per line and active day. Days are combined before
    the shuffle, so a line with very many records sends one row per task.
    """
    days = valid_usage(usage).groupBy("subscriber_id").agg(F.collect_set(event_date()).alias("days"))
    known = subscribers.select("subscriber_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.join(known, "subscriber_id", "left_semi"), batch_id, sink)

    run_available(days.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(write).trigger(availableNow=True).start())


def silence_alerts(lines: DataFrame, silent_days: int = 7) -> DataFrame:
    """``subscriber_id, last_active_day, alert_day, resumed_on`` from ``subscriber_id, days``.

    A line gets an alert for each active day that ``silent_days`` days without
    activity follow, once the last of these is over or anyone is active on it.
    ``resumed_on`` is the line's next active day, if there is one.
    """
    latest = lines.agg(F.max(F.array_max("days"))).first()[0]
    ordered = lines.select("subscriber_id", F.array_sort("days").alias("days"))
    gaps = F.transform("days", lambda day, i: F.struct(
        day.alias("last_active_day"), F.date_add(day, silent_days).alias("alert_day"),
        F.get("days", i + 1).alias("resumed_on")))
    return (ordered.select("subscriber_id", F.inline(gaps))
            .where(F.col("resumed_on").isNull() | (F.col("resumed_on") > F.col("alert_day")))
            .where(F.col("alert_day") <= F.lit(latest).cast("date")))


def read_silence_alerts(spark: SparkSession, sink: str, silent_days: int = 7) -> DataFrame:
    """The alerts that hold after the batches written so far."""
    return silence_alerts(latest_per_key(spark, sink, LINE_DAYS, ["subscriber_id"]), silent_days)
