"""Working through queued report requests.

Requests are triaged in one pass (parse the date text, check the lookback
and the report name). Accepted requests are answered in bulk: all requests
of one kind in a chunk share one plan, however many there are, instead of
one Spark job per request. Chunks are the calendar days on which requests
were made; every chunk's outputs replace their own partitions, and the
outcome table doubles as the record of finished chunks, so a stopped run
started again redoes nothing that finished and repeats no row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.functions.dates import parse_report_date
from subscriber_reports.functions.usage import clean_service, event_date
from subscriber_reports.operators.activity import register_columns, valid_usage
from subscriber_reports.session import fresh_path, shared_dir
from subscriber_reports.sources.tables import read_table

KNOWN_REPORTS = ("active_subscribers", "last_active_update", "usage_summary")

OUTCOME_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("report", T.StringType()),
    T.StructField("report_date", T.DateType()), T.StructField("lookback", T.IntegerType()),
    T.StructField("outcome", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("chunk", T.DateType())])


def triage_requests(requests: DataFrame) -> DataFrame:
    """``request_id, report, report_date, lookback, outcome, reason, chunk`` for every request."""
    report_date = parse_report_date("date_text")
    lookback = F.coalesce(F.col("lookback_days"), F.lit(1)).cast("int")
    reason = (F.when(report_date.isNull(), "bad_date")
              .when(lookback < 1, "bad_lookback")
              .when(~F.col("report").isin(*KNOWN_REPORTS) | F.col("report").isNull(), "unknown_report"))
    return requests.select(
        "request_id", "report", report_date.alias("report_date"), lookback.alias("lookback"),
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("outcome"), reason.alias("reason"),
        F.to_date("requested_at").alias("chunk"))


def _windows(accepted: DataFrame) -> DataFrame:
    """Distinct (report_date, lookback) windows asked for, with their first day."""
    return (accepted.select("report_date", "lookback").distinct()
            .withColumn("first_day", F.date_sub("report_date", F.col("lookback") - 1)))


def _asked_usage(usage: DataFrame, accepted: DataFrame) -> DataFrame:
    """Usage of the days that the accepted requests can touch; a refresh reads everything before its date."""
    earliest = F.lit("0001-01-01").cast("date")
    first = F.when(F.col("report") == "last_active_update", earliest).otherwise(
        F.greatest(F.date_sub("report_date", F.col("lookback") - 1), earliest))
    low, high = accepted.agg(F.min(first).cast("string"), F.max("report_date").cast("string")).first()
    if high is None:
        return usage.where("false")
    return usage.where(F.to_date("event_time").between(F.lit(low).cast("date"), F.lit(high).cast("date")))


def _window_join(days: DataFrame, windows: DataFrame) -> DataFrame:
    """Pair activity days with every requested window that contains them.

    Each window is expanded into its days, as far as there is activity, and
    activity joins on the day.
    """
    low, high = days.agg(F.min("activity_date"), F.max("activity_date")).first()
    windows = (windows.withColumn("from", F.greatest("first_day", F.lit(low).cast("date")))
               .withColumn("to", F.least("report_date", F.lit(high).cast("date"))).where("from <= to"))
    window_days = windows.select("report_date", "lookback", F.explode(F.sequence("from", "to")).alias("activity_date"))
    return days.join(window_days, "activity_date")


def daily_usage(usage: DataFrame) -> DataFrame:
    """``subscriber_id, activity_date, service, n``: activity rows per subscriber, day and service.

    Combined map-side; the answers of every report kind are computed from
    this one table, so a run scans usage once.
    """
    return (valid_usage(usage)
            .groupBy("subscriber_id", event_date().alias("activity_date"), clean_service().alias("service"))
            .agg(F.count(F.lit(1)).alias("n")))


def _day_steps(per_day: DataFrame, group: str) -> DataFrame:
    """``<group>, activity_date, next_day, n_subscribers, n_records``: subscribers by active day and the active day after it.

    A window that ends on day E holds exactly one day of each subscriber
    active in it whose next active day is missing or later than E. So distinct
    subscribers of any window are a sum over these few rows, and no subscriber
    is expanded into the windows that ask for them. ``per_day`` has one row
    per subscriber, ``<group>`` and day; subscribers count once in each group.
    """
    shared_dir(per_day.sparkSession)
    later = F.lead("activity_date").over(Window.partitionBy("subscriber_id", group).orderBy("activity_date"))
    return (per_day.withColumn("next_day", later).groupBy(group, "activity_date", "next_day")
            .agg(F.count(F.lit(1)).alias("n_subscribers"), F.sum("n").alias("n_records")).checkpoint())


def _last_in_window() -> Column:
    return F.col("next_day").isNull() | (F.col("next_day") > F.col("report_date"))


def active_subscriber_answers(accepted: DataFrame, per_day: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``request_id, report_date, segment, active_subscribers`` for accepted requests."""
    asked = accepted.where(F.col("report") == "active_subscribers")
    days = (per_day.groupBy("subscriber_id", "activity_date").agg(F.sum("n").alias("n"))
            .join(register_columns(subscribers, ["segment"]), "subscriber_id"))
    counts = (_window_join(_day_steps(days, "segment"), _windows(asked)).where(_last_in_window())
              .groupBy("report_date", "lookback", "segment")
              .agg(F.sum("n_subscribers").alias("active_subscribers")))
    return (asked.select("request_id", "report_date", "lookback", "chunk")
            .join(counts, ["report_date", "lookback"])
            .select("chunk", "request_id", "report_date", "segment", "active_subscribers"))


def usage_summary_answers(accepted: DataFrame, per_day: DataFrame) -> DataFrame:
    """``request_id, report_date, service, n_records, n_subscribers`` for accepted requests."""
    asked = accepted.where(F.col("report") == "usage_summary")
    summary = (_window_join(_day_steps(per_day, "service"), _windows(asked))
               .groupBy("report_date", "lookback", "service")
               .agg(F.sum("n_records").alias("n_records"),
                    F.sum(F.when(_last_in_window(), F.col("n_subscribers"))).alias("n_subscribers")))
    return (asked.select("request_id", "report_date", "lookback", "chunk")
            .join(summary, ["report_date", "lookback"])
            .select("chunk", "request_id", "report_date", "service", "n_records", "n_subscribers"))


def last_active_answers(accepted: DataFrame, per_day: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``request_id, report_date, n_changed``: register rows a refresh as of that date would change.

    A subscriber's stored date moves by a refresh as of D exactly when they
    have an activity day after the stored date and on or before D, i.e. when
    their first activity day after the stored date is at most D. That day is
    one value per subscriber, so the answer for every requested date is a
    running count over those days.
    """
    asked = accepted.where(F.col("report") == "last_active_update")
    stored = subscribers.select("subscriber_id", "last_active_date")
    moves = (per_day.select("subscriber_id", F.col("activity_date").alias("d")).distinct()
             .join(stored, "subscriber_id")
             .where(F.col("last_active_date").isNull() | (F.col("d") > F.col("last_active_date")))
             .groupBy("subscriber_id").agg(F.min("d").alias("first_move")))
    per_day = moves.groupBy(F.col("first_move").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    dates = asked.select(F.col("report_date").alias("day")).distinct().withColumn("n", F.lit(0).cast("long"))
    running = (per_day.unionByName(dates).groupBy("day").agg(F.sum("n").alias("n"))
               .withColumn("n_changed", F.sum("n").over(
                   Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (asked.select("chunk", "request_id", "report_date")
            .join(running.select(F.col("day").alias("report_date"), "n_changed"), "report_date")
            .select("chunk", "request_id", "report_date", "n_changed"))


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _merge_chunks(df: DataFrame, path: str, todo: DataFrame) -> None:
    """Write the rows of the requests in ``todo``; other requests of the same chunks keep theirs."""
    stored = _stored(df.sparkSession, path, df.schema)
    kept = (stored.join(todo.select("chunk").distinct(), "chunk", "left_semi")
            .join(todo.select("request_id"), "request_id", "left_anti").select(*df.columns))
    # The partitions being replaced are read first, so their rows are set aside before writing.
    rows = df.unionByName(kept).checkpoint()
    (rows.hint("rebalance", "chunk").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("chunk").parquet(path))


def run_request_queue(spark: SparkSession, requests: DataFrame, usage: DataFrame, subscribers: DataFrame,
                      out_root: str, max_chunks: int | None = None) -> bool:
    """Answer pending requests chunk by chunk; True when no chunk is left.

    Answers go to ``<out_root>/<report>``, rejected requests with their
    reason to ``<out_root>/rejected`` and every outcome to
    ``<out_root>/outcomes`` (written last for a chunk, so a chunk counts as
    finished only once its answers are in place).
    """
    shared_dir(spark)
    outcomes_path = f"{out_root.rstrip('/')}/outcomes"
    finished = _stored(spark, outcomes_path, OUTCOME_SCHEMA).select("request_id")
    # Set aside, because finishing requests changes which ones are pending.
    pending = triage_requests(requests).join(finished, "request_id", "left_anti").checkpoint()
    pending_chunks = [r.chunk for r in pending.select("chunk").distinct().orderBy("chunk").collect()]
    if max_chunks is not None:
        batch, rest = pending_chunks[:max_chunks], pending_chunks[max_chunks:]
    else:
        batch, rest = pending_chunks, []
    if batch:
        chunk_rows = spark.createDataFrame([(c,) for c in batch], "chunk date")
        todo = pending.join(chunk_rows, "chunk", "left_semi")
        accepted = todo.where(F.col("outcome") == "accepted")
        per_day = daily_usage(_asked_usage(usage, accepted)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _merge_chunks(active_subscriber_answers(accepted, per_day, subscribers),
                          f"{out_root}/active_subscribers", todo)
            _merge_chunks(usage_summary_answers(accepted, per_day), f"{out_root}/usage_summary", todo)
            _merge_chunks(last_active_answers(accepted, per_day, subscribers), f"{out_root}/last_active_update", todo)
        finally:
            per_day.unpersist()
        _merge_chunks(todo.where(F.col("outcome") == "rejected"), f"{out_root}/rejected", todo)
        _merge_chunks(todo, outcomes_path, todo)
    return not rest


def read_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    return (spark.read.schema(OUTCOME_SCHEMA).parquet(f"{out_root.rstrip('/')}/outcomes")
            .select("request_id", "report", "report_date", "lookback", "outcome", "reason"))


def report_request_queue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Work through every queued request of ``folder`` into a fresh output folder; return outcomes."""
    out_root = fresh_path(spark, "report-requests")
    run_request_queue(spark, read_table(spark, folder, "report_requests"),
                      read_table(spark, folder, "usage_records"), read_table(spark, folder, "subscribers"),
                      out_root)
    return read_outcomes(spark, out_root)


REPORT_REQUEST_QUEUE_JOB_SQL = r"""
WITH p AS (
  SELECT request_id, report,
         CASE WHEN regexp_matches(date_text, '^[ \t]*(\d{1,2})\.[ \t]*(\d{1,2})\.[ \t]*(\d{4})([^0-9]|$)')
              THEN CAST(make_date(CAST(regexp_extract(date_text, '^[ \t]*(\d{1,2})\.[ \t]*(\d{1,2})\.[ \t]*(\d{4})', 3) AS INTEGER), 1, 1)
                        + to_months(CAST(regexp_extract(date_text, '^[ \t]*(\d{1,2})\.[ \t]*(\d{1,2})\.[ \t]*(\d{4})', 2) AS INTEGER) - 1)
                        + to_days(CAST(regexp_extract(date_text, '^[ \t]*(\d{1,2})\.[ \t]*(\d{1,2})\.[ \t]*(\d{4})', 1) AS INTEGER) - 1)
                   AS DATE) END AS report_date,
         CAST(COALESCE(lookback_days, 1) AS INTEGER) AS lookback
  FROM report_requests),
r AS (
  SELECT *, CASE WHEN report_date IS NULL THEN 'bad_date' WHEN lookback < 1 THEN 'bad_lookback'
                 WHEN report IS NULL OR report NOT IN ('active_subscribers', 'last_active_update', 'usage_summary')
                 THEN 'unknown_report' END AS reason
  FROM p)
SELECT request_id, report, report_date, lookback,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason
FROM r
"""
