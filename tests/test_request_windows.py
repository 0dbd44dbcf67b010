"""Requests for many windows are answered from sums by day, not from subscribers repeated for each window."""

from __future__ import annotations

import datetime as dt

from subscriber_reports.jobs import request_queue as rq


def test_windows_meet_sums_and_not_subscribers(spark, monkeypatch):
    first, joined, join = dt.date(2024, 2, 1), [], rq._window_join
    active = {s: (0, 3) if s % 2 else (1, 3, 8) for s in range(60)}
    per_day = spark.createDataFrame([(s, first + dt.timedelta(d), "sms", 2) for s, days in active.items() for d in days],
                                    "subscriber_id long, activity_date date, service string, n long")
    lines = spark.createDataFrame([(s, "A") for s in active], "subscriber_id long, segment string")
    asked = [(d, back) for d in (2, 4, 8) for back in (1, 3, 9)]
    accepted = spark.createDataFrame(
        [(10 * k + (kind == "usage_summary"), kind, first + dt.timedelta(d), back, first) for k, (d, back) in enumerate(asked)
         for kind in ("active_subscribers", "usage_summary")],
        "request_id long, report string, report_date date, lookback int, chunk date")
    monkeypatch.setattr(rq, "_window_join", lambda days, windows: joined.append(days.count()) or join(days, windows))
    counts = {r.request_id // 10: r.active_subscribers for r in rq.active_subscriber_answers(accepted, per_day, lines).collect()}
    sums = {r.request_id // 10: (r.n_records, r.n_subscribers) for r in rq.usage_summary_answers(accepted, per_day).collect()}
    expected = {k: [sum(d - back < day <= d for day in days) for days in active.values()] for k, (d, back) in enumerate(asked)}
    assert counts == {k: sum(map(bool, n)) for k, n in expected.items() if any(n)}
    assert sums == {k: (2 * sum(n), sum(map(bool, n))) for k, n in expected.items() if any(n)}
    assert max(joined) == 5
