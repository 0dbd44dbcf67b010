"""Source mixing: targets by hand-worked examples, sampling by its promises."""

from __future__ import annotations

from collections import defaultdict

import pytest

from subscriber_reports.llm.mixing import fill_targets, mix_report, mix_sources
from tests.llm.rows import ODD, documents, text


@pytest.mark.parametrize(("sizes", "weights", "total", "expected"), [
    ([100, 100, 100], [3, 1, 2], 300, [150, 50, 100]),
    # The first source is capped at 200; its excess of 100 goes to the others by weight.
    ([100, 1000, 1000], [3, 1, 2], 600, [200, 400 / 3, 800 / 3]),
    # The excess of the first lifts the third above its cap too.
    ([10, 1000, 100], [3, 1, 2], 600, [20, 380, 200]),
    ([10, 10], [1, 1], 1000, [20, 20]),
    ([0, 10], [1, 1], 15, [0, 15]),
    ([0, 0], [1, 1], 0, [0, 0]),
])
def test_targets(spark, sizes, weights, total, expected):
    rows = [(str(i), s, float(w)) for i, (s, w) in enumerate(zip(sizes, weights, strict=True))]
    got = fill_targets(spark.createDataFrame(rows, "key string, available long, weight double"), total, 2).orderBy("key")
    assert [r.target for r in got.collect()] == pytest.approx(expected)


def _table(spark):
    docs = documents(spark, [*ODD[:-1], *(text(i, 5 + i % 60) for i in range(501)), ODD[-1]], key="clash", size="clash")
    return docs.selectExpr("*", "case when doc_id % 2 = 0 then 'big' when doc_id % 7 = 0 then null "
                                "else concat('s', doc_id % 3) end as source")


def test_sampling_meets_its_targets(spark):
    docs = _table(spark)
    got = mix_report(docs).collect()
    assert sorted(got) == sorted(mix_report(docs.repartition(3)).collect())
    words = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in got} == words
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.taken % max(r["size"], 1) == 0 and r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(words.values()))
    assert all(abs(taken[s] - target[s]) <= 3 for s in target), (taken, target)
    assert sorted(mix_report(docs, seed=1).collect()) != sorted(got)


def test_a_long_text_does_not_end_the_partial_pass(spark):
    docs = documents(spark, [text(0, 2000), *(text(i, 10) for i in range(1, 201))], source="one")
    for seed in range(4):
        taken = sum(r.taken for r in mix_report(docs, weights=(1,), share=0.6, seed=seed).collect())
        assert abs(taken - 2400) <= 5


def test_mix_repeats_rows(spark):
    docs = _table(spark)
    times = defaultdict(int)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        times[r.doc_id] += 1
    assert all(r.taken == times[r.doc_id] * r["size"] for r in mix_report(docs).collect())
    assert max(times.values()) == 2
    assert mix_sources(docs.where("false")).count() == 0
