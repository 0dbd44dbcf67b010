"""Repeated passages: planted ones are found, stock phrases are left alone."""

from __future__ import annotations

import numpy as np
import pytest

from subscriber_reports.llm.substring_dedup import chunk_ends, gear_hashes, remove_repeats, repeated_passages, without_spans
from tests.llm.rows import ODD, documents, text


def _prose(seed, n):
    """Made-up words that hardly repeat."""
    letters = np.random.default_rng(seed).integers(97, 123, (n, 6)).astype(np.uint8)
    return " ".join(bytes(w).decode() for w in letters)


def test_rolling_hash():
    data = np.frombuffer(_prose(1, 40).encode(), np.uint8)
    gear, h = gear_hashes(np.arange(256, dtype=np.uint8)[:1])[0], 0
    table = [int(gear_hashes(np.array([b], np.uint8))[0]) for b in range(256)]
    assert gear == table[0]
    for byte, got in zip(data, gear_hashes(data), strict=True):
        h = (2 * h + table[byte]) % 2**32
        assert h == got


def test_planted_passages(spark):
    phrase = _prose(999, 12)
    texts = []
    for i in range(120):
        middle = _prose(1000 + i // 3, 52) if i < 60 else phrase
        texts.append(f"{_prose(i, 30 + i)} {middle} {_prose(500 + i, 40)}")
    docs = documents(spark, texts, start="clash", digest="clash")
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert sorted(found) == list(range(60))
    assert all(r.repeats for r in found.values() if r.doc_id % 3)
    assert all(not r.repeats for r in found.values() if r.doc_id % 3 == 0)
    for r in found.values():
        middle = _prose(1000 + r.doc_id // 3, 52)
        assert all(texts[r.doc_id][s.start:s.end] in middle for s in r.shared)
    left = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert len(left) == 120 and all(len(left[i]) < len(texts[i]) - 119 for i, r in found.items() if r.repeats)
    assert all(left[i] == texts[i] for i in range(120) if i not in found or not found[i].repeats)


def _shared_windows(texts, size):
    """Documents with ``size`` consecutive words that another document has too, by looking at all of them."""
    seen = {}
    for i, t in enumerate(texts):
        words = t.split()
        for k in range(len(words) - size + 1):
            seen.setdefault(tuple(words[k:k + size]), set()).add(i)
    return set().union(*(found for found in seen.values() if len(found) > 1))


@pytest.mark.parametrize("alphabet,length", [("0123456789", 1), ("abcdefghijklmnopqrstuvwxyz", 2), ("一二三四五六七八九十", 1)])
def test_passages_of_short_words(spark, alphabet, length):
    rng = np.random.default_rng(length)

    def words(n):
        return ["".join(rng.choice(list(alphabet), length)) for _ in range(n)]

    texts = []
    for i in range(80):
        middle = middle if i % 2 and i < 60 else words(51)
        texts.append(" ".join([*words(30 + i), *middle, *words(25)]))
    found = {r.doc_id for r in repeated_passages(documents(spark, texts)).collect()}
    assert found == _shared_windows(texts, 51) == set(range(60))


def test_words_of_chunks():
    for value, n in [("a bc  d\n", 3), ("一二三 four", 4), ("x" * 65, 3), (" \n ", 0), ("", 0), (_prose(3, 500), 500)]:
        ends, words = chunk_ends(value.encode())
        assert words.sum() == n
        assert list(ends) == sorted(set(ends)) and (ends[-1] if len(ends) else 0) == len(value.encode())


def test_odd_rows(spark):
    docs = documents(spark, ODD, row="clash")
    again = docs.unionByName(docs.selectExpr("cast(null as long) as doc_id", "text", "row")).unionByName(docs.where("doc_id = 5"))
    found = {r.doc_id: (len(r.shared), len(r.repeats)) for r in repeated_passages(again).collect()}
    assert found == {5: (1, 0), 6: (1, 1)}
    cleaned = remove_repeats(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: "" if i == 6 else t for i, t in enumerate(ODD)}
    assert repeated_passages(docs.where("false")).count() == 0


def test_cutting_inside_a_character():
    assert without_spans("aéb", [{"start": 2, "end": 3}]) == "ab"
    assert without_spans(None, []) is None and without_spans(text(1, 3), None) == text(1, 3)
