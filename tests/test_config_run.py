"""Configured report runs: reload, append, refusals, and targets in folders or a database."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from subscriber_reports.jobs.config_run import (
    config_driven_report_run, folder_targets, read_targets, run_configured_reports)
from subscriber_reports.sources.tables import read_table

# Made-up report files: a good one, one with columns that fit no target, one that fails as it runs,
# one with two statements, and one that is no query.
FILES = {
    "good": "SELECT :report_date AS report_date, 'a' AS grp, 5L AS active_subscribers",
    "wide": "SELECT :report_date AS report_date, 'a' AS x, 'b' AS y, 5L AS active_subscribers",
    "fails": "SELECT :report_date AS report_date, 'a' AS grp, CAST(raise_error('no') AS BIGINT) AS active_subscribers",
    "two": "SELECT 1; SELECT 2",
    "command": "CREATE DATABASE never_made",
}


def _document(target: str, path: str) -> bytes:
    return (f"<root><parameters><insertTable>{target}</insertTable>"
            f"<sqlFullFilePath>{path}</sqlFullFilePath></parameters></root>").encode()


@pytest.fixture
def files(spark):
    rows = [(i, name, "utf-8", text.encode()) for i, (name, text) in enumerate(FILES.items())]
    rows.append((99, "good", "utf-8", b"SELECT 'the file with the smaller id counts'"))
    return spark.createDataFrame(rows, "file_id long, path string, encoding string, content binary")


def _runs(spark, runs):
    rows = [(i, f"/x/config_{i}.xml", config, date, reload) for i, (config, date, reload) in enumerate(runs)]
    return spark.createDataFrame(rows, "run_id long, config_path string, config binary, date_text string, reload boolean")


def test_runs_append_reload_and_fail_without_touching_targets(spark, files, tmp_path):
    runs = _runs(spark, [
        (_document("rpt.a", "good"), "01.02.2024", False),
        (_document("rpt.a", "good"), "01.02.2024", None),
        (_document("rpt.b", "good"), "02.02.2024", False),
        (_document("rpt.b", "good"), "03.02.2024", True),
        *[(_document("rpt.a", name), "04.02.2024", True) for name in ("wide", "fails", "two", "command", "none")],
        (_document("rpt.a", "good"), "soon", True),
        (_document("", "good"), "04.02.2024", True),
        (b"<root><parameters>", "04.02.2024", True),
        (None, None, None)])
    summary = run_configured_reports(runs, files, folder_targets(str(tmp_path))).orderBy("run_id").collect()
    assert [r.rows_written for r in summary] == [1] * 4 + [None] * 9
    assert [r.error is None for r in summary] == [True] * 4 + [False] * 9
    stored = sorted(map(tuple, read_targets(spark, str(tmp_path), ["rpt.a", "rpt.b", "rpt.empty"]).collect()))
    assert stored == [("rpt.a", dt.date(2024, 2, 1), "a", 5)] * 2 + [("rpt.b", dt.date(2024, 2, 3), "a", 5)]


def test_no_runs(spark, files, tmp_path):
    assert run_configured_reports(_runs(spark, []), files, folder_targets(str(tmp_path))).count() == 0


def test_runs_of_the_tables_count_known_subscribers(spark, sf_dir):
    rows = config_driven_report_run(spark, sf_dir).collect()
    known = read_table(spark, sf_dir, "subscribers").count()
    assert rows and all(0 < r.active_subscribers <= known and r.report_date for r in rows)
