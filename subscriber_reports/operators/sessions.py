"""Sessions of activity split by silence, without one task per subscriber.

A plain window ``PARTITION BY subscriber_id ORDER BY event_time`` puts all
of one line's records in one task; a gateway SIM with a tenth of all usage
would make that task a tenth of the job. Instead records are cut into
short time buckets per subscriber:

1. Within each (subscriber, bucket) a window marks where a session starts
   and numbers the bucket's local sessions.
2. Each bucket is summarised by its first and last time and its number of
   local sessions (at most one row per bucket with activity).
3. A window over those summaries, per subscriber, decides whether a
   bucket's first session continues the previous bucket's last one, and
   gives each bucket the number of sessions that came before it.
4. Records get a global session number from their bucket's offset, and
   sessions are aggregated.

Every window partition is bounded by one bucket of one line, or by the
number of buckets a line has, so the hot line is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, bucket_minutes: int) -> Column:
    """Whole ``bucket_minutes`` periods since 1970-01-01, from the local timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MINUTE", epoch, ts) / F.lit(bucket_minutes)).cast("long")


def sessionize(records: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 15,
               key: str = "subscriber_id", ts: str = "event_time", tiebreak: str = "record_id") -> DataFrame:
    """Add ``session_no``: per ``key``, a new session starts at the first record
    and whenever a record comes more than ``gap_minutes`` after the previous
    one (exactly ``gap_minutes`` continues the session)."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rec = records.withColumn("_bucket", _bucket(F.col(ts), bucket_minutes))

    local = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    prev = F.lag(ts).over(local)
    rec = rec.withColumn("_new", F.when(prev.isNull() | (F.col(ts) > prev + gap), 1).otherwise(0))
    rec = rec.withColumn("_local", F.sum("_new").over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    buckets = (rec.groupBy(key, "_bucket")
               .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_local").alias("_n")))
    across = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(across)
    buckets = buckets.withColumn(
        "_cont", F.when(prev_last.isNotNull() & (F.col("_first") <= prev_last + gap), 1).otherwise(0))
    buckets = buckets.withColumn("_offset", F.coalesce(F.sum(F.col("_n") - F.col("_cont")).over(
        across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    numbered = rec.join(buckets.select(key, "_bucket", "_cont", "_offset"), [key, "_bucket"])
    return (numbered.withColumn("session_no", F.col("_offset") + F.col("_local") - F.col("_cont"))
            .drop("_bucket", "_new", "_local", "_cont", "_offset"))
