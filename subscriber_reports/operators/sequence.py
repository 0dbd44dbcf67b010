"""Numbering and neighbours of rows in per-key order, without one task per key.

``row_number``, ``lag`` and ``lead`` over ``PARTITION BY key`` put every row
of a key in one task, so a key holding a third of a table would make that
task a third of the job. Here rows are cut into time buckets per key:
windows run inside each (key, bucket); a small summary per bucket (its row
count, first and last row) gets a window per key over buckets only; and
each row takes its global number and its neighbours across bucket edges
from the summary. Every window partition is one bucket of one key, or the
list of one key's buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_reports.session import shared_dir


def ordered_sequence(df: DataFrame, key: str, ts: str, tiebreak: str, lag_columns: Sequence[str] = (),
                     lead_columns: Sequence[str] = (), bucket_minutes: int = 1440) -> DataFrame:
    """Add ``seq`` (from 1), ``prev_<c>`` for ``lag_columns`` and ``next_<c>`` for ``lead_columns``.

    Order within a key is ``ts`` then ``tiebreak`` (NULL times first).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    bucket = F.coalesce(F.floor(F.timestamp_diff("MINUTE", epoch, F.col(ts)) / F.lit(bucket_minutes)),
                        F.lit(-(2 ** 62))).cast("long")
    order = F.struct(F.col(ts), F.col(tiebreak))
    local = Window.partitionBy(key, "_b").orderBy(F.col(ts).asc_nulls_first(), F.col(tiebreak))
    rows = df.withColumn("_b", bucket).withColumn("_i", F.row_number().over(local))
    for c in lag_columns:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(local))
    for c in lead_columns:
        rows = rows.withColumn(f"_lead_{c}", F.lead(c).over(local))

    aggs = [F.count(F.lit(1)).alias("_n")]
    if lag_columns:
        aggs.append(F.max_by(F.struct(*lag_columns), order).alias("_last"))
    if lead_columns:
        aggs.append(F.min_by(F.struct(*lead_columns), order).alias("_first"))
    across = Window.partitionBy(key).orderBy("_b")
    summary = rows.groupBy(key, "_b").agg(*aggs).withColumn(
        "_offset", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if lag_columns:
        summary = summary.withColumn("_prev_last", F.lag("_last").over(across))
    if lead_columns:
        summary = summary.withColumn("_next_first", F.lead("_first").over(across))
    keep = [c for c in ("_n", "_offset", "_prev_last", "_next_first") if c in summary.columns]
    joined = rows.join(summary.select(key, "_b", *keep), [key, "_b"])

    out = joined.withColumn("seq", (F.col("_offset") + F.col("_i")).cast("int"))
    for c in lag_columns:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_i") == 1, F.col(f"_prev_last.{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    for c in lead_columns:
        out = out.withColumn(f"next_{c}", F.when(F.col("_i") == F.col("_n"), F.col(f"_next_first.{c}"))
                             .otherwise(F.col(f"_lead_{c}")))
    return out.drop("_b", "_i", *keep, *[f"_lag_{c}" for c in lag_columns],
                    *[f"_lead_{c}" for c in lead_columns])


def numbered(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add each row's place, from 1, in the order of the whole table.

    The rows are sorted in ranges, one partition after the other, so a place
    is that within the partition after all rows of earlier ones; only the
    partitions' sizes come to the driver.
    """
    shared_dir(rows.sparkSession)
    ordered = rows.orderBy(*order).checkpoint()
    part = F.spark_partition_id().alias("part")
    sizes = {r.part: r.n for r in ordered.groupBy(part).agg(F.count(F.lit(1)).alias("n")).collect()}
    before = list(accumulate((sizes.get(k, 0) for k in range(max(sizes, default=0))), initial=0))
    at = F.monotonically_increasing_id()
    place = F.get(F.lit(before), F.shiftright(at, 33).cast("int")) + at.bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.withColumn(name, place.cast("long"))
