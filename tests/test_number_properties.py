"""Property test: every written form of a number normalises to the same digits."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from subscriber_reports.functions.usage import normalize_msisdn


@st.composite
def written_forms(draw):
    digits = draw(st.text(alphabet="0123456789", min_size=3, max_size=15).filter(lambda d: not d.startswith("00")))
    prefix = draw(st.sampled_from(["", "+", "00"]))
    out, i = [], 0
    while i < len(digits):
        step = draw(st.integers(min_value=1, max_value=4))
        out.append(digits[i:i + step])
        i += step
    sep = draw(st.sampled_from([" ", "-", "", ") ", " ("]))
    return digits, prefix + sep.join(out)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(written_forms(), min_size=1, max_size=30))
def test_forms_normalise_to_their_digits(spark, batch):
    df = spark.createDataFrame([(i, form) for i, (_, form) in enumerate(batch)], "i int, n string")
    got = {r.i: r.x for r in df.select("i", normalize_msisdn("n").alias("x")).collect()}
    for i, (digits, _) in enumerate(batch):
        assert got[i] == digits
