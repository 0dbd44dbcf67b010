"""Jobs that write a new version of the subscriber register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from subscriber_reports.operators.activity import valid_usage
from subscriber_reports.operators.register import latest_changes, merge_status_changes, update_date_column
from subscriber_reports.sinks.versioned import commit_version, current_version, read_current
from subscriber_reports.sources.tables import SUBSCRIBERS

REFRESHED_SCHEMA = T.StructType(SUBSCRIBERS.fields + [T.StructField("changed", T.BooleanType())])


def read_register(spark: SparkSession, root: str) -> DataFrame:
    """Current version of the register (without the ``changed`` flag of its last update)."""
    return read_current(spark, root, SUBSCRIBERS)


def refresh_last_active(spark: SparkSession, register_root: str, usage: DataFrame,
                        report_date: dt.date | str) -> DataFrame:
    """Write the register with ``last_active_date`` refreshed from usage as a new version.

    The current version is read and the result is committed as the next
    one, so the table being read is never overwritten. Returns the new
    version as written, with ``changed``.
    """
    register = read_register(spark, register_root)
    refreshed = update_date_column(register, valid_usage(usage), "subscriber_id", "last_active_date",
                                   report_date, "event_time")
    path = commit_version(spark, register_root, refreshed, note=f"last_active_date as of {report_date}")
    return spark.read.schema(REFRESHED_SCHEMA).parquet(path).select(*REFRESHED_SCHEMA.fieldNames())


def merge_status_feed(spark: SparkSession, register_root: str, status_log: DataFrame) -> DataFrame:
    """Apply each subscriber's latest status and tariff change; write the register as a new version."""
    register = read_register(spark, register_root)
    merged = merge_status_changes(register, latest_changes(status_log))
    path = commit_version(spark, register_root, merged, note="status feed merge")
    return spark.read.schema(REFRESHED_SCHEMA).parquet(path).select(*REFRESHED_SCHEMA.fieldNames())


def seed_register(spark: SparkSession, register_root: str, subscribers: DataFrame) -> str:
    """Start a versioned register from an existing register table, if it has no version yet."""
    latest = current_version(spark, register_root)
    return latest[1] if latest else commit_version(spark, register_root, subscribers.select(*SUBSCRIBERS.fieldNames()),
                                                   note="initial load")
