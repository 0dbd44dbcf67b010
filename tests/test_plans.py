"""Physical plans: pushdown, single scans, no Python outside the XML and SQL-file paths."""

from __future__ import annotations

import contextlib
import io

import pytest

from subscriber_reports.plans import active_reports as ar
from subscriber_reports.plans import register_reports as rr
from subscriber_reports.plans import usage_reports as ur
from subscriber_reports.plans import xml_reports as xr
from tests.compare import spark_frame


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_report_pushes_the_day_into_the_scan(spark, sf_dir):
    plan = _plan(ar.active_subscribers_daily(spark, sf_dir))
    assert "GreaterThanOrEqual(event_time,2024-02-15T00:00)" in plan
    assert "LessThan(event_time,2024-02-16T00:00)" in plan
    assert "ReadSchema: struct<subscriber_id:bigint,event_time:timestamp_ntz>" in plan


def test_backfill_scans_usage_once(spark, sf_dir):
    plan = _plan(ar.active_subscribers_backfill(spark, sf_dir))
    assert plan.count("usage_records.parquet") == 1


@pytest.mark.parametrize("report", [
    ar.active_subscribers_daily, ar.active_subscribers_backfill, ar.rolling_active_counts,
    ur.subscriber_monthly_usage, ur.usage_sessions, ur.in_network_call_pairs, rr.parse_report_date,
    rr.status_log_clean_history,
], ids=lambda f: f.__name__)
def test_reports_run_without_python(spark, sf_dir, report):
    plan = _plan(report(spark, sf_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_xml_fields_parse_each_document_once(spark, sf_dir):
    plan = _plan(xr.xml_field_value(spark, sf_dir))
    assert plan.count("ArrowEvalPython (") == 1


def test_top_k_limits_before_the_shuffle(spark, sf_dir):
    plan = _plan(ur.top_subscribers_by_charge(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("report", [ar.active_subscribers_backfill, ur.usage_sessions, ur.hot_subscriber_share],
                         ids=lambda f: f.__name__)
def test_partitioning_never_changes_a_result(spark, sf_dir, report):
    def rows():
        frame = spark_frame(report(spark, sf_dir))
        return sorted(map(repr, frame.itertuples(index=False, name=None)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
