"""Weights, noise and the draw against direct computations."""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import pytest

from subscriber_reports.llm.resampling import cutoff_key, document_resampling, draw_documents, gumbel_noise, rank_documents
from tests.llm.rows import ODD, documents, text


def features(content: str | None) -> list[str]:
    words = (content or "").lower().split()
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def plain_ranks(texts, target, percent, min_words, buckets, seed):
    """All weights and scores, and a full sort."""
    s, t = (Counter(crc32(f.encode()) % buckets for x in group for f in features(x)) for group in (texts, target))
    n_s, n_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in range(buckets)]
    rows = {}
    for i, x in enumerate(texts):
        found = features(x)
        weight = math.floor(sum(gain[crc32(f.encode()) % buckets] for f in found) / len(found)) if found else 0
        rows[i] = [len(found), weight, weight + gumbel_noise(i, seed), None]
    fit = sorted((-rows[i][2], i) for i, x in enumerate(texts) if len((x or "").split()) >= min_words)
    for rank, (_, i) in enumerate(fit[:len(fit) * percent // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("percent", [0, 30, 100])
def test_ranks_match_a_full_sort(spark, percent):
    texts = [x for x in ODD if x is None or x.isascii()] + [text(k, 5 + k % 40) for k in range(300)]
    target = [text(k, 30) for k in range(900, 910)] + [None, ""]
    got = rank_documents(documents(spark, texts), documents(spark, target), percent, buckets=500).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == plain_ranks(texts, target, percent, 20, 500, 7)


def test_table_drawn_towards_the_benchmark(spark, tmp_path):
    texts, target = [text(k, 15 + k % 20) for k in range(200)], [text(k, 30) for k in range(900, 905)]
    documents(spark, texts, weight="clash").write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, target).withColumnRenamed("doc_id", "item_id").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = document_resampling(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == plain_ranks(texts, target, 25, 20, 10_000, 7)


@pytest.mark.parametrize("n", [1, 2, 57, 4000])
def test_cutoff_is_the_kth_key(spark, n):
    keys = sorted(((k * 7919) % 13, (k * 31) % 1000) for k in range(n))
    table = spark.createDataFrame(keys, "down long, id long").repartition(7)
    for k in {1, n // 3 + 1, n}:
        assert cutoff_key(table, k) == keys[k - 1]


def test_drawing_prefers_texts_like_the_target(spark):
    plain = [text(k, 40) for k in range(200)]
    alike = ["zebra quartz violin " * 15 for _ in range(8)]
    drawn = draw_documents(documents(spark, plain + alike, rank="kept"), documents(spark, alike * 50), 12, buckets=5000)
    rows = drawn.collect()
    # The noise lets others through too.
    assert len(rows) == 24 and all(r.rank == "kept" for r in rows)
    assert sum(r.doc_id >= 200 for r in rows) >= 6


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, text(1, 30))] * 4 + [(None, text(2, 30))] * 4 + [(3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ranks = [r.rank for r in rank_documents(docs, docs.limit(0), 50).collect()]
    assert len(ranks) == 9 and sorted(r for r in ranks if r) == [1, 2, 3, 4]
    assert rank_documents(docs.limit(0), docs, 50).count() == 0
