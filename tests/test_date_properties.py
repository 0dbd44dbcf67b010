"""Property tests for day-first date texts against a plain Python model of the rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from subscriber_reports.functions.dates import parse_report_date, parse_report_date_strict

LENIENT = re.compile(r"^[ \t]*(\d{1,2})\.[ \t]*(\d{1,2})\.[ \t]*(\d{4})(?!\d)")


def lenient_model(text: str | None) -> dt.date | None:
    if text is None:
        return None
    m = LENIENT.match(text)
    if not m:
        return None
    day, month, year = (int(g) for g in m.groups())
    y, mo = year + (month - 1) // 12, (month - 1) % 12 + 1
    try:
        return dt.date(y, mo, 1) + dt.timedelta(days=day - 1)
    except (ValueError, OverflowError):
        return None


def strict_model(text: str | None) -> dt.date | None:
    if text is None or not re.fullmatch(r"\d{2}\.\d{2}\.\d{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d.%m.%Y").date()
    except ValueError:
        return None


blank = st.sampled_from(["", " ", "\t", "  "])
number = st.integers(min_value=0, max_value=99)
texts = st.one_of(
    st.builds(lambda b1, d, b2, m, b3, y, tail, pad: f"{b1}{d:0{pad}d}.{b2}{m:0{pad}d}.{b3}{y}{tail}",
              blank, number, blank, number, blank, st.integers(min_value=0, max_value=99999),
              st.sampled_from(["", " x", "0", "-", " 12:00"]), st.sampled_from([1, 2])),
    st.text(alphabet="0123456789. -\tx", max_size=14),
    st.none())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_follow_the_rules(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    rows = df.select("i", parse_report_date("t").alias("lenient"),
                     parse_report_date_strict("t").alias("strict")).collect()
    for r in rows:
        text = batch[r.i]
        assert r.lenient == lenient_model(text), text
        assert r.strict == strict_model(text), text
        if r.strict is not None:
            assert r.lenient == r.strict
