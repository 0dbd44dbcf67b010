"""Structured Streaming jobs over the usage feed and the register change feed.

Sources are folders of files that arrive in load order; each job reads
them with an explicit schema, ``maxFilesPerTrigger`` files per micro-batch,
and keeps its progress in a checkpoint folder, so a job started again
resumes where it stopped. ``run_available`` processes everything present
and returns, which is how the jobs run as scheduled batches; the same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from subscriber_reports.functions.usage import event_date
from subscriber_reports.operators.activity import dedupe_records
from subscriber_reports.sources.tables import STATUS_LOG, USAGE_RECORDS
from subscriber_reports.streaming.changelog import read_changelog, write_batch


def read_feed(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the files under ``landing`` (a folder or glob), oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing))


def run_available(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, handler, mode: str = "update") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(handler).trigger(availableNow=True).start())


# -- daily active subscribers -------------------------------------------------------

ACTIVE_SCHEMA = T.StructType([T.StructField("report_date", T.DateType()), T.StructField("segment", T.StringType()),
                              T.StructField("active_subscribers", T.LongType())])


def stream_active_subscribers(usage: DataFrame, subscribers: DataFrame, checkpoint: str, sink: str) -> None:
    """Daily active subscribers by segment, kept up to date as usage files arrive.

    Streaming state holds the distinct (subscriber, day) pairs seen so far
    and the count per (day, segment); a row arriving weeks late still
    updates its day. Pairs are deduplicated before the register join, so a
    micro-batch joins only the pairs it has not seen before (the register
    is read as a static table). Only changed counts are written.
    """
    active = (usage.where(F.col("subscriber_id").isNotNull() & F.col("event_time").isNotNull())
              .select("subscriber_id", event_date().alias("report_date"))
              .dropDuplicates(["subscriber_id", "report_date"])
              .join(subscribers.select("subscriber_id", "segment"), "subscriber_id")
              .groupBy("report_date", "segment").agg(F.count(F.lit(1)).alias("active_subscribers")))
    run_available(_start(active, checkpoint, lambda df, bid: write_batch(df, bid, sink)))


# -- first delivery of every record ------------------------------------------------------

DEDUP_COLUMNS = ["record_id", "subscriber_id", "event_time", "service", "charge", "source_file", "loaded_at"]


def stream_usage_dedup(usage: DataFrame, checkpoint: str, sink: str) -> None:
    """Keep each record's first delivery as usage files arrive in load order.

    Each micro-batch keeps its own first delivery per record, then drops the
    records already kept by earlier batches, whatever their event time: a
    correction may move a record to another day. The check reads one column
    of the stored rows. A replayed batch finds its own rows already kept and
    adds nothing.
    """
    cols = [c for c in USAGE_RECORDS.fieldNames()]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = dedupe_records(batch.select(*cols)).withColumn("event_date", event_date())
        first = first.persist()
        try:
            seen = read_changelog(spark, sink, T.StructType(
                USAGE_RECORDS.fields + [T.StructField("event_date", T.DateType())])).select("record_id")
            fresh = first.join(seen, "record_id", "left_anti")
            (fresh.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "event_date")
             .write.mode("append").partitionBy("event_date").parquet(sink))
        finally:
            first.unpersist()

    run_available(_start(usage, checkpoint, handle, mode="append"))


def read_deduplicated(spark: SparkSession, sink: str) -> DataFrame:
    schema = T.StructType(USAGE_RECORDS.fields + [T.StructField("event_date", T.DateType())])
    return read_changelog(spark, sink, schema).select(*DEDUP_COLUMNS)


# -- cell load in event-time windows ------------------------------------------------------

CELL_WINDOW_SCHEMA = T.StructType([T.StructField("cell_id", T.LongType()),
                                   T.StructField("window_start", T.TimestampNTZType()),
                                   T.StructField("n_rows", T.LongType())])


def stream_cell_load_windows(usage: DataFrame, checkpoint: str, sink: str, minutes: int = 15,
                             allowed_lateness: str | None = None) -> None:
    """Rows per cell in ``minutes``-long event-time windows aligned to the hour.

    Without ``allowed_lateness`` every late row still updates its window
    (state is kept for all windows); with it, a watermark lets Spark drop
    the state of windows older than the allowed lateness.
    """
    rows = usage.where(F.col("cell_id").isNotNull() & F.col("event_time").isNotNull())
    if allowed_lateness:
        rows = rows.withWatermark("event_time", allowed_lateness)
    counts = (rows.groupBy("cell_id", F.window("event_time", f"{minutes} minutes").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .select("cell_id", F.col("w.start").alias("window_start"), "n_rows"))
    run_available(_start(counts, checkpoint, lambda df, bid: write_batch(df, bid, sink)))


# -- rows behind the watermark ---------------------------------------------------------------

QUARANTINE_SCHEMA = T.StructType(USAGE_RECORDS.fields + [
    T.StructField("watermark", T.TimestampNTZType()), T.StructField("reason", T.StringType())])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_event_time", T.TimestampNTZType())])


def stream_late_row_quarantine(usage: DataFrame, checkpoint: str, accepted_sink: str, quarantine_sink: str,
                               progress_sink: str, delay_hours: int = 24) -> None:
    """Split the usage stream into rows on time and rows behind the event-time watermark.

    The watermark of batch N is the largest event time of batches before N
    minus ``delay_hours``, as Spark defines it; it is recomputed from a
    per-batch progress table, so a replayed batch splits exactly as before.
    Rows without an event time cannot be placed and are quarantined too.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_changelog(spark, progress_sink, PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id)
        seen = earlier.agg(F.max("max_event_time").alias("m")).first().m
        watermark = F.lit(seen).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(delay_hours)} HOURS") \
            if seen is not None else F.lit(None).cast("timestamp_ntz")
        rows = batch.select(*USAGE_RECORDS.fieldNames()).withColumn("watermark", watermark).withColumn(
            "reason", F.when(F.col("event_time").isNull(), "no_event_time")
            .when(F.col("event_time") < F.col("watermark"), "behind_watermark"))
        rows = rows.persist()
        try:
            write_batch(rows.where(F.col("reason").isNotNull()), batch_id, quarantine_sink)
            write_batch(rows.where(F.col("reason").isNull()).drop("watermark", "reason"), batch_id, accepted_sink)
            write_batch(rows.agg(F.max("event_time").alias("max_event_time")), batch_id, progress_sink)
        finally:
            rows.unpersist()

    run_available(_start(usage, checkpoint, handle, mode="append"))


# -- register change feed ---------------------------------------------------------------------

LATEST_CHANGE_SCHEMA = T.StructType([
    T.StructField("subscriber_id", T.LongType()),
    T.StructField("status_change", T.StructType([T.StructField("changed_at", T.TimestampNTZType()),
                                                 T.StructField("change_id", T.LongType()),
                                                 T.StructField("new_status", T.StringType())])),
    T.StructField("tariff_change", T.StructType([T.StructField("changed_at", T.TimestampNTZType()),
                                                 T.StructField("change_id", T.LongType()),
                                                 T.StructField("tariff_code", T.StringType())]))])


def stream_register_changes(status_log: DataFrame, checkpoint: str, sink: str) -> None:
    """Latest status and latest tariff change per subscriber, as the change feed arrives.

    The state per subscriber is two ``max`` values over (changed_at,
    change_id): repeats change nothing and a change arriving late wins
    only if it is the latest.
    """
    latest = status_log.groupBy("subscriber_id").agg(
        F.max(F.struct("changed_at", "change_id", "new_status")).alias("status_change"),
        F.max(F.when(F.col("tariff_code").isNotNull(), F.struct("changed_at", "change_id", "tariff_code")))
        .alias("tariff_change"))
    run_available(_start(latest, checkpoint, lambda df, bid: write_batch(df, bid, sink)))


def apply_register_changes(subscribers: DataFrame, latest: DataFrame) -> DataFrame:
    """The register with streamed latest changes applied: ``subscriber_id, status, tariff_code``."""
    return (subscribers.select("subscriber_id", "status", "tariff_code")
            .join(latest, "subscriber_id", "left")
            .select("subscriber_id",
                    F.coalesce(F.col("status_change.new_status"), F.col("status")).alias("status"),
                    F.coalesce(F.col("tariff_change.tariff_code"), F.col("tariff_code")).alias("tariff_code")))


__all__ = ["read_feed", "stream_active_subscribers", "stream_usage_dedup", "read_deduplicated",
           "stream_cell_load_windows", "stream_late_row_quarantine", "stream_register_changes",
           "apply_register_changes", "ACTIVE_SCHEMA", "CELL_WINDOW_SCHEMA", "QUARANTINE_SCHEMA",
           "LATEST_CHANGE_SCHEMA", "STATUS_LOG", "USAGE_RECORDS"]
