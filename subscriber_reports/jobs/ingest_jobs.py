"""Loading raw deliveries into clean tables, with quarantines for what cannot be used."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.functions.usage import clean_service, event_date
from subscriber_reports.functions.xml import field_value, xml_document
from subscriber_reports.operators.activity import dedupe_records
from subscriber_reports.operators.joins import spread_lookup
from subscriber_reports.session import fresh_path, shared_dir
from subscriber_reports.sinks.versioned import commit_version, read_current
from subscriber_reports.sources.tables import USAGE_RECORDS, read_table

CLEAN_USAGE = T.StructType([
    *USAGE_RECORDS.fields[:3], T.StructField("event_date", T.DateType()), *USAGE_RECORDS.fields[3:]])

# Checks in the order they are applied; the first failing one is the reason.
USAGE_CHECKS = ("null_subscriber", "unknown_subscriber", "null_event_time", "null_service", "negative_duration")


def usage_rejection_reason() -> F.Column:
    return (F.when(F.col("subscriber_id").isNull(), "null_subscriber")
            .when(F.col("_unknown").isNotNull(), "unknown_subscriber")
            .when(F.col("event_time").isNull(), "null_event_time")
            .when(F.col("service").isNull(), "null_service")
            .when(F.col("duration_s") < 0, "negative_duration"))


def ingest_usage(spark: SparkSession, raw_paths: list[str], subscribers: DataFrame, clean_path: str,
                 quarantine_path: str) -> None:
    """Load raw usage files into a clean table partitioned by event date.

    Raw files are read with the declared schema. Per ``record_id`` the first
    delivery is kept (earliest load, then smallest file); it is valid when
    its subscriber is known, it has an event time and a service, and its
    duration is not negative. Valid rows get a cleaned service code and an
    ``event_date``; invalid ones go to the quarantine with the first failing
    check as ``reason``.

    Stored copies of the delivered records take part in the choice, so any
    number of deliveries, repeated ones too, leaves the tables that a single
    delivery of all files would. Of the clean table, ids and days are searched
    for the delivered records; whole rows are read and rewritten only for the
    days concerned.
    """
    shared_dir(spark)
    raw = spark.read.schema(USAGE_RECORDS).parquet(*raw_paths)
    ids = raw.select("record_id").distinct()
    stored, set_aside = _stored_usage(spark, clean_path), read_quarantine(spark, quarantine_path)
    named = _days(stored.select("record_id", "event_date").join(ids, "record_id", "left_semi"))
    earlier = stored.where(F.col("event_date").isin(named)).join(ids, "record_id", "left_semi")
    as_delivered = (earlier.withColumn("service", F.col("delivered_service")).select(*USAGE_RECORDS.fieldNames())
                    .unionByName(set_aside.join(ids, "record_id", "left_semi").select(*USAGE_RECORDS.fieldNames())))
    candidates = raw.unionByName(as_delivered)
    unknown = (candidates.select("subscriber_id").where(F.col("subscriber_id").isNotNull()).distinct()
               .join(subscribers.select("subscriber_id"), "subscriber_id", "left_anti")
               .withColumn("_unknown", F.lit(True)))
    checked = (spread_lookup(dedupe_records(candidates), unknown, "subscriber_id", "record_id")
               .withColumn("reason", usage_rejection_reason()).checkpoint())
    clean = (checked.where(F.col("reason").isNull()).withColumn("delivered_service", F.col("service"))
             .withColumn("service", clean_service()).withColumn("event_date", event_date())
             .select(*_STORED_USAGE.fieldNames()))
    rewritten = stored.where(F.col("event_date").isin(named + _days(clean)))
    rows = clean.unionByName(rewritten.join(ids, "record_id", "left_anti").select(*clean.columns))
    if not rewritten.isEmpty():
        # What is read is about to be overwritten.
        rows = rows.checkpoint()
        # A day whose last record has moved away keeps one blank row, which readers pass over: a partition
        # that gets no rows would not be replaced.
        emptied = sorted(set(named) - set(_days(rows)))
        blank = [tuple(day if f.name == "event_date" else None for f in _STORED_USAGE.fields) for day in emptied]
        rows = rows.unionByName(spark.createDataFrame(blank, _STORED_USAGE))
    # Rebalancing by day lets adaptive execution size each day's files to
    # the advisory partition size: a big day is split over several tasks,
    # small days are merged, and no task writes a file per day.
    (rows.hint("rebalance", "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(clean_path))
    rejected = (checked.where(F.col("reason").isNotNull()).select(*_QUARANTINE.fieldNames())
                .unionByName(set_aside.join(ids, "record_id", "left_anti")))
    commit_version(spark, quarantine_path, rejected, ["reason"], "ingest")


_STORED_USAGE = T.StructType([*CLEAN_USAGE.fields, T.StructField("delivered_service", T.StringType())])
_QUARANTINE = T.StructType([*USAGE_RECORDS.fields, T.StructField("reason", T.StringType())])


def _days(rows: DataFrame) -> list[dt.date]:
    """The distinct event dates of some rows."""
    return [r.event_date for r in rows.select("event_date").distinct().collect()]


def _stored_usage(spark: SparkSession, clean_path: str) -> DataFrame:
    try:
        stored = spark.read.schema(_STORED_USAGE).parquet(clean_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        stored = spark.createDataFrame([], _STORED_USAGE)
    return stored.where(F.col("record_id").isNotNull())


def read_clean_usage(spark: SparkSession, clean_path: str) -> DataFrame:
    return _stored_usage(spark, clean_path).select(*CLEAN_USAGE.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Records that could not be used, as delivered, each with its ``reason``."""
    return read_current(spark, quarantine_path, _QUARANTINE)


def usage_ingest_job(spark: SparkSession, folder: str, runs: int = 1) -> DataFrame:
    """Ingest the usage records of ``folder`` into a fresh clean table and read it back."""
    target = fresh_path(spark, "usage-clean")
    subscribers = read_table(spark, folder, "subscribers")
    for _ in range(runs):
        ingest_usage(spark, [f"{folder.rstrip('/')}/usage_records.parquet"], subscribers,
                     f"{target}/clean", f"{target}/quarantine")
    return read_clean_usage(spark, f"{target}/clean")


PROFILE_FIELDS = ("msisdn", "segment", "tariff", "region")
PROFILE_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("path", T.StringType()),
                               *[T.StructField(f, T.StringType()) for f in PROFILE_FIELDS]])


def ingest_xml_profiles(docs: DataFrame, profile_path: str, quarantine_path: str) -> None:
    """Turn landing XML files into one profile row per readable document.

    Zero-byte and hidden files are skipped and appear nowhere; documents
    that do not parse (or carry a DOCTYPE or an unknown encoding) go to the
    quarantine with their status. Each document is parsed once.
    """
    parsed = docs.select("doc_id", "path", xml_document("content", "path", "subscriber").alias("xml")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ok = parsed.where(F.col("xml.status") == "ok")
        ok.select("doc_id", "path", *[field_value(F.col("xml.section"), f).alias(f) for f in PROFILE_FIELDS]) \
            .write.mode("overwrite").parquet(profile_path)
        (parsed.where(~F.col("xml.status").isin("ok", "skipped"))
         .select("doc_id", "path", F.col("xml.status").alias("reason"))
         .write.mode("overwrite").parquet(quarantine_path))
    finally:
        parsed.unpersist()


def xml_profile_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CRM XML landing files of ``folder`` into a fresh profile table and read it back."""
    target = fresh_path(spark, "xml-profiles")
    ingest_xml_profiles(read_table(spark, folder, "xml_docs"), f"{target}/profiles", f"{target}/quarantine")
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{target}/profiles")



USAGE_INGEST_JOB_SQL = """
WITH f AS (
  SELECT * EXCLUDE (first_rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY loaded_at ASC NULLS FIRST,
             source_file ASC NULLS FIRST, subscriber_id ASC NULLS FIRST, event_time ASC NULLS FIRST,
             service ASC NULLS FIRST, direction ASC NULLS FIRST, other_party ASC NULLS FIRST,
             duration_s ASC NULLS FIRST, volume_kb ASC NULLS FIRST, charge ASC NULLS FIRST,
             cell_id ASC NULLS FIRST, roaming ASC NULLS FIRST, attrs ASC NULLS FIRST) AS first_rn
    FROM usage_records)
  WHERE first_rn = 1)
SELECT record_id, subscriber_id, event_time, CAST(event_time AS DATE) AS event_date,
       LOWER(TRIM(service)) AS service, direction, other_party, duration_s, volume_kb, charge, cell_id,
       roaming, attrs, source_file, loaded_at
FROM f
WHERE subscriber_id IN (SELECT subscriber_id FROM subscribers) AND event_time IS NOT NULL
  AND service IS NOT NULL AND (duration_s IS NULL OR duration_s >= 0)
"""
