"""Batch jobs: ingestion, request queue, report target runs and register versions."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from subscriber_reports.jobs import ingest_jobs, register_jobs, request_queue
from subscriber_reports.plans import active_reports as ar
from subscriber_reports.plans import register_reports as rr
from subscriber_reports.plans import xml_reports as xr
from subscriber_reports.sources.tables import read_table
from tests.compare import assert_matches_sql, spark_frame


def _sorted(rows, width=None):
    rows = [tuple(r)[:width] if width else tuple(r) for r in rows]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def _scratch(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_usage_ingest_matches_sql_and_reruns_cleanly(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(ingest_jobs.usage_ingest_job(spark, folder), ingest_jobs.USAGE_INGEST_JOB_SQL, folder)
    assert_matches_sql(ingest_jobs.usage_ingest_job(spark, odd_dir, runs=2), ingest_jobs.USAGE_INGEST_JOB_SQL,
                       odd_dir)


def test_xml_profile_ingest_keeps_readable_documents(spark, sf_dir):
    profiles = ingest_jobs.xml_profile_ingest_job(spark, sf_dir)
    values = xr.xml_field_value(spark, sf_dir).where("ok").drop("ok")
    docs = read_table(spark, sf_dir, "xml_docs").select("doc_id", "path").where(~F.col("path").rlike("/[_.][^/]*$"))
    expected = values.join(docs, "doc_id").select("doc_id", "path", "msisdn", "segment", "tariff", "region")
    assert _sorted(profiles.collect()) == _sorted(expected.collect())


def test_request_queue_matches_sql_and_resumes(spark, sf_dir):
    assert_matches_sql(request_queue.report_request_queue_job(spark, sf_dir),
                       request_queue.REPORT_REQUEST_QUEUE_JOB_SQL, sf_dir)
    out = _scratch("queue")
    args = (read_table(spark, sf_dir, "report_requests"), read_table(spark, sf_dir, "usage_records"),
            read_table(spark, sf_dir, "subscribers"), out)
    assert not request_queue.run_request_queue(spark, *args, max_chunks=3)
    partial = request_queue.read_outcomes(spark, out).count()
    assert 0 < partial
    while not request_queue.run_request_queue(spark, *args, max_chunks=5):
        pass
    assert_matches_sql(request_queue.read_outcomes(spark, out), request_queue.REPORT_REQUEST_QUEUE_JOB_SQL,
                       sf_dir)
    answers = spark.read.parquet(f"{out}/active_subscribers")
    accepted = request_queue.read_outcomes(spark, out).where(
        (F.col("outcome") == "accepted") & (F.col("report") == "active_subscribers")).collect()
    sample = accepted[0]
    got = {r.segment: r.active_subscribers for r in answers.where(F.col("request_id") == sample.request_id).collect()}
    want = {r.segment: r.active_subscribers for r in ar.active_subscribers_daily(
        spark, sf_dir, sample.report_date.isoformat(), sample.lookback).collect()}
    assert got == want


def test_register_versions(spark, sf_dir):
    root = _scratch("register")
    subs = read_table(spark, sf_dir, "subscribers")
    register_jobs.seed_register(spark, root, subs)
    usage = read_table(spark, sf_dir, "usage_records")
    first = register_jobs.refresh_last_active(spark, root, usage, "2024-02-17")
    assert first.count() == subs.count() and first.where("changed").count() > 0
    again = register_jobs.refresh_last_active(spark, root, usage, "2024-02-17")
    assert again.where("changed").count() == 0
    merged = register_jobs.merge_status_feed(spark, root, read_table(spark, sf_dir, "status_log"))
    want = spark_frame(rr.subscriber_status_merge(spark, sf_dir)).sort_values("subscriber_id")
    got = spark_frame(merged.select("subscriber_id", "status", "tariff_code", "changed")).sort_values("subscriber_id")
    assert got.values.tolist() == want.values.tolist()


def _usage_rows(spark, *rows):
    """Made-up usage rows: record, subscriber, event day of February, load day of February, file."""
    usage = [(record, subscriber, dt.datetime(2024, 2, day) if day else None, "voice", dt.datetime(2024, 2, loaded), file)
             for record, subscriber, day, loaded, file in rows]
    frame = spark.createDataFrame(usage, "record_id long, subscriber_id long, event_time timestamp_ntz, service string, "
                                         "loaded_at timestamp_ntz, source_file string")
    path = _scratch("delivery")
    columns = [F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in ingest_jobs.USAGE_RECORDS.fields]
    frame.select(*columns).write.mode("overwrite").parquet(path)
    return path


def test_deliveries_add_up(spark):
    first = _usage_rows(spark, (1, 7, 1, 3, "a"), (2, 7, 1, 3, "a"), (3, None, 1, 3, "a"), (4, 7, 9, 8, "a"), (9, 8, 2, 3, "a"))
    # A late row for an old day, a re-delivery of a set-aside record, and an earlier copy with another event day.
    second = _usage_rows(spark, (5, 7, 1, 9, "b"), (3, 7, 1, 9, "b"), (4, 7, 4, 2, "b"), (6, 7, None, 9, "b"))
    subscribers = spark.createDataFrame([(7,)], "subscriber_id long")

    def ingest(*deliveries):
        out = _scratch("ingest")
        for paths in deliveries:
            ingest_jobs.ingest_usage(spark, paths, subscribers, f"{out}/clean", f"{out}/quarantine")
        return (_sorted(ingest_jobs.read_clean_usage(spark, f"{out}/clean").collect()),
                _sorted(ingest_jobs.read_quarantine(spark, f"{out}/quarantine").collect()))

    together = ingest([first, second])
    assert ([r[0] for r in together[0]], [r[0] for r in together[1]]) == ([1, 2, 4, 5], [3, 6, 9])
    assert ingest([first], [second]) == ingest([second], [first], [first]) == together


def test_later_requests_for_a_finished_day(spark, sf_dir):
    out, day = _scratch("queue"), dt.datetime(2024, 3, 1, 8)
    rows = [(1, "active_subscribers", "15.02.2024", False, 2_000_000_000, day, "x"), (2, "nonsense", "15.02.2024", False, 1, day, "x"),
            (3, "usage_summary", "15.02.2024", False, 1, day, "x"), (4, "active_subscribers", "16.02.2024", False, 1, day, "x")]
    requests = spark.createDataFrame(rows, read_table(spark, sf_dir, "report_requests").schema)
    tables = read_table(spark, sf_dir, "usage_records"), read_table(spark, sf_dir, "subscribers"), out
    for asked in ("request_id <= 2", "request_id >= 3", "true"):
        assert request_queue.run_request_queue(spark, requests.where(asked), *tables)
    outcomes = request_queue.read_outcomes(spark, out).collect()
    assert sorted((r.request_id, r.outcome) for r in outcomes) == [(1, "accepted"), (2, "rejected"), (3, "accepted"), (4, "accepted")]
    answered = spark.read.parquet(f"{out}/active_subscribers").groupBy("request_id", "segment").count().collect()
    assert {r.request_id for r in answered} == {1, 4} and all(r["count"] == 1 for r in answered)
