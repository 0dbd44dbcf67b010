"""Strings that occur earlier, against a search of all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from subscriber_reports.llm.earlier_copies import (document_earlier_copies, earlier_copies, merged, nearest_smaller,
                                                   remove_earlier_copies, repeated_windows)
from tests.llm.rows import ODD, documents, text


def covered(rows: list[tuple[int, str | None]], length: int) -> dict[int, list[bool]]:
    """For each document, whether each of its bytes lies in a string that also starts earlier."""
    seen: set[bytes] = set()
    found = {}
    for doc_id, content in sorted(rows):
        data = (content or "").encode()
        marks = [False] * len(data)
        for start in range(len(data) - length + 1):
            window = data[start:start + length]
            if window in seen:
                marks[start:start + length] = [True] * length
            seen.add(window)
        found[doc_id] = marks
    return found


def ranges_as_marks(rows, found) -> dict[int, list[bool]]:
    marks = {doc_id: [False] * len((content or "").encode()) for doc_id, content in rows}
    for r in found:
        marks[r.id][r.start:r.end] = [True] * (r.end - r.start)
    return marks


def made_up_texts() -> list[str | None]:
    """Whole copies, edited copies, a passage with different surroundings, repeats within a text, and one run of a letter."""
    passage, base = text(5, 60), text(6, 300)
    around = [f"{text(100 + k, 12)} {passage} {text(200 + k, 12)}" for k in range(30)]
    edited = [base.replace("river", "delta", k) for k in range(1, 5)]
    return [*ODD, base, *edited, *around, f"{passage} {passage}", "a" * 500, "b" + "a" * 300, "é" * 200, "é" * 90]


@pytest.mark.parametrize("most_slices", [20_000, 3])
@pytest.mark.parametrize("length", [64, 100])
def test_all_earlier_strings_are_found(spark, length, most_slices):
    texts = made_up_texts()
    random.Random(3).shuffle(texts)
    rows = list(enumerate(texts))
    found = earlier_copies(documents(spark, texts), length, most_slices=most_slices).collect()
    assert ranges_as_marks(rows, found) == covered(rows, length)


def test_what_is_left_of_a_table(spark, tmp_path):
    texts = made_up_texts()
    documents(spark, texts, spans="clash").write.parquet(f"{tmp_path}/documents.parquet")
    expected = {}
    for doc_id, marks in covered(list(enumerate(texts)), 100).items():
        data, runs = (texts[doc_id] or "").encode(), sum(b and not a for a, b in zip([False, *marks], marks, strict=False))
        kept = bytes(byte for byte, gone in zip(data, marks, strict=True) if not gone)
        expected[doc_id] = (len(data), sum(marks), runs, hashlib.sha256(kept).hexdigest())
    got = document_earlier_copies(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == expected


def test_windows_of_one_text_match_earlier_ones_only():
    data = np.frombuffer((text(1, 50) + text(2, 20) + text(1, 50)).encode(), np.uint8)
    starts = np.arange(len(data) - 40 + 1)
    seen, expected = set(), []
    for s in starts.tolist():
        window = data[s:s + 40].tobytes()
        expected.append(window in seen)
        seen.add(window)
    assert repeated_windows(data, starts, 40).tolist() == expected


def test_nearest_smaller_value():
    values = np.random.default_rng(1).permutation(200)
    expected = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(200)]
    assert nearest_smaller(values).tolist() == expected


def test_removal_keeps_rows_columns_and_first_copies(spark):
    copy = text(9, 80)
    rows = [(1, copy, "x"), (2, copy, "y"), (2, copy, "y"), (None, copy, None), (3, None, "z"), (4, "short", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").withColumnRenamed("spans", "row")
    got = sorted(((r.doc_id or 0, r.text, r.row) for r in remove_earlier_copies(docs).collect()), key=str)
    # A row without an id is compared with nothing; both rows of a repeated id lose the passage.
    assert got == sorted([(1, copy, "x"), (2, "", "y"), (2, "", "y"), (0, copy, None), (3, None, "z"), (4, "short", "z")], key=str)
    assert remove_earlier_copies(docs.limit(0)).columns == docs.columns
    assert remove_earlier_copies(docs.limit(0)).count() == 0


def test_touching_ranges_become_one():
    spans = [{"start": 5, "end": 9}, {"start": 0, "end": 3}, {"start": 9, "end": 10}, {"start": 6, "end": 7}]
    assert merged(spans) == [{"start": 0, "end": 3}, {"start": 5, "end": 10}]
    assert merged(None) == []
