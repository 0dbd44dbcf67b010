"""Subscriber activity: which usage rows count, and on which day.

Activity is a usage row whose ``subscriber_id`` is set and known to the
register and whose ``event_time`` is set; its day is the calendar date of
``event_time`` as written. Usage is by far the largest table and one line
(an M2M gateway) can carry a large share of it, so every helper here shrinks
the data before it meets the register: rows are reduced to distinct
(subscriber, day) pairs, or to one row per record, with partial (map-side)
aggregation, and only then joined to the register by ``subscriber_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_reports.functions.usage import event_date

ONE_DAY = dt.timedelta(days=1)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def midnight(day: dt.date) -> Column:
    """Midnight opening ``day`` as a TIMESTAMP_NTZ literal.

    Comparing the raw timestamp against literals of its own type (rather
    than comparing ``to_date(ts)``) lets Parquet skip row groups by their
    min/max statistics.
    """
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def in_days(ts_col: str, start: dt.date | None, end: dt.date | None) -> Column:
    """``ts_col`` falls on a calendar day from ``start`` to ``end`` inclusive."""
    cond = F.col(ts_col).isNotNull()
    if start is not None:
        cond = cond & (F.col(ts_col) >= midnight(start))
    if end is not None:
        cond = cond & (F.col(ts_col) < midnight(end + ONE_DAY))
    return cond


def valid_usage(usage: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Usage rows with a subscriber and an event time, optionally within days."""
    return usage.where(F.col("subscriber_id").isNotNull() & in_days("event_time", start, end))


def register_columns(subscribers: DataFrame, dims: Iterable[str | Column] = ()) -> DataFrame:
    """The register's key and the requested attribute columns."""
    return subscribers.select("subscriber_id", *dims)


def activity_days(usage: DataFrame, subscribers: DataFrame, start: dt.date | None = None,
                  end: dt.date | None = None, dims: Sequence[str | Column] = ()) -> DataFrame:
    """Distinct ``(subscriber_id, activity_date)`` of known subscribers, with ``dims``.

    The distinct runs before the join, so however many rows a line has on a
    day, one pair per day is shuffled and joined.
    """
    pairs = (valid_usage(usage, start, end)
             .select("subscriber_id", event_date("event_time").alias("activity_date"))
             .distinct())
    return pairs.join(register_columns(subscribers, dims), "subscriber_id")


def dedupe_records(usage: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``record_id``: its first delivery.

    The earliest ``loaded_at`` wins, ties going to the smallest
    ``source_file`` and then to the smallest values, so the pick is
    deterministic even where copies of a record disagree. Filters applied
    before this call decide which deliveries compete. Implemented as a
    ``min`` over a struct, which Spark combines map-side, so exact repeats
    and re-deliveries collapse before the shuffle on ``record_id``.
    """
    cols = [c for c in (columns or usage.columns) if c not in ("record_id", "loaded_at", "source_file")]
    first = F.min(F.struct(F.col("loaded_at"), F.col("source_file"), *[F.col(c) for c in cols]))
    picked = usage.groupBy("record_id").agg(first.alias("_r"))
    keep = [c for c in (columns or usage.columns) if c != "record_id"]
    return picked.select("record_id", *[F.col(f"_r.{c}").alias(c) for c in keep])


def first_delivery_sql(where: str, columns: Sequence[str], source: str = "usage_records") -> str:
    """SQL for ``dedupe_records`` over the rows of ``source`` matching ``where``."""
    cols = [c for c in columns if c not in ("record_id", "loaded_at", "source_file")]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["loaded_at", "source_file", *cols])
    listed = ", ".join(["record_id", *columns])
    return (f"SELECT {listed} FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY {order}) "
            f"AS first_rn FROM {source} WHERE {where}) WHERE first_rn = 1")


def calendar(start: dt.date, end: dt.date, name: str = "report_date", spark=None,
             like: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end``: a small date dimension."""
    session = spark if spark is not None else like.sparkSession
    return session.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))
