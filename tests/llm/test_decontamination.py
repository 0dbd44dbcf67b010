"""Benchmark overlap against a direct search for every window."""

from __future__ import annotations

import re
import tracemalloc

from subscriber_reports.llm import decontamination
from subscriber_reports.llm.decontamination import benchmark_overlap, drop_contaminated, window_set
from tests.llm.rows import ODD, documents, text

ITEMS = [text(20, 30), text(21, 10), "Harbour; LAMP!", None, "...", text(20, 30), "É é ß 一二"]
TEXTS = [*ODD, text(3, 20) + " " + text(20, 30).upper().replace(" ", ", ") + " " + text(4, 20),
         " ".join(text(20, 30).split()[5:15]), " ".join(text(20, 30).split()[5:14]), text(21, 10) + text(5, 3), "harbour\nlamp"]


def _words(value):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(value):
    words, hit, found = _words(value), set(), set()
    for item, passage in enumerate(ITEMS):
        known = _words(passage)
        size = min(10, len(known))
        for k in range(len(known) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == known[k:k + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    return len(words), hit, sorted(found)


def _check(spark):
    docs = documents(spark, TEXTS, items="clash", n_words="clash")
    benchmark = documents(spark, ITEMS).withColumnRenamed("doc_id", "item_id")
    got = {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, r["items"])
           for r in benchmark_overlap(docs, benchmark).collect()}
    assert got == {i: _expected(t) for i, t in enumerate(TEXTS)}
    assert any(hit for _, hit, _ in got.values())
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, (_, hit, _) in got.items() if not hit)


def test_matches_a_direct_search(spark):
    _check(spark)


def test_benchmark_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 30)
    monkeypatch.setattr(decontamination, "PIECE_WINDOWS", 7)
    _check(spark)


def test_blocks_of_a_long_benchmark_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20_000)
    monkeypatch.setattr(decontamination, "PIECE_WINDOWS", 500)
    long = " ".join(f"w{i}" for i in range(100_000))
    items = documents(spark, [long, text(1, 500), long])
    sizes = [sum(map(len, known.value["windows"].values()))
             for known in decontamination._blocks(items.where("doc_id < 2"), 10, "doc_id", "text")]
    assert len(sizes) == 6 and sum(sizes) == 100_000 - 9 + 500 - 9 and max(sizes) < 30_000


def test_memory_of_a_window():
    items = [(str(k), " ".join(f"w{k}x{i}" for i in range(500))) for k in range(40)]
    tracemalloc.start()
    try:
        known = window_set(items, 10)
        assert tracemalloc.get_traced_memory()[0] < 400 * 20_000 and len(known["vocabulary"]) == 20_000
    finally:
        tracemalloc.stop()


def test_empty_tables(spark):
    docs = documents(spark, TEXTS)
    none = documents(spark, ["x"]).withColumnRenamed("doc_id", "item_id").where("false")
    assert drop_contaminated(docs, none).count() == len(TEXTS)
    assert benchmark_overlap(docs.where("false"), none).count() == 0
