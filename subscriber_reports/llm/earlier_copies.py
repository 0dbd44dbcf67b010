"""Removing every string of a given length that occurs earlier in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or further ahead in the same one.
Within one text this is what a longest-previous-factor array tells: in the
order of the suffixes, the longest earlier match of a suffix is the next
one above or below it that starts earlier.

For a corpus, the text is dealt out so that equal strings meet:

1. Each window of ``length`` bytes has an anchor, the stretch of 32 bytes in
   it with the lowest hash. Equal windows have equal anchors, and neighbouring
   windows mostly share one, so a slice of text with a run of windows stands
   for all of them.
2. Of equal slices the earliest stays, and all windows of the others go.
   An anchor that is left with one slice is done.
3. Anchors left with several different slices, as at the borders of a copied
   passage, send these to one task, which finds earlier matches from the
   suffix order of their text. An anchor with too many of them for a task
   sends single windows, which are dealt out by their content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from subscriber_reports.llm.substring_dedup import gear_hashes, without_spans
from subscriber_reports.operators.joins import spread_lookup
from subscriber_reports.session import fresh_path

#: Bytes of an anchor: as many as a 32-bit gear hash covers.
ANCHOR = 32
#: Windows of a text looked at together, which bounds memory for very long texts.
_PIECE = 1 << 20
#: Slices of a task looked at together.
_ROWS = 1 << 19
#: An anchor with more different slices than this is dealt out by single windows.
MOST_SLICES = 20_000
#: Bytes of slices whose suffixes are ordered together.
_BLOCK = 1 << 21
#: A slice's place in its document: first window times this, plus the number of windows.
_PLACE = 1 << 20


def anchored_runs(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows that share an anchor: first window, number of windows and start of the anchor.

    Every window of the text is in exactly one run.
    """
    n_windows, reach = len(data) - length + 1, length - ANCHOR + 1
    for start in range(0, n_windows, _PIECE):
        n = min(_PIECE, n_windows - start)
        hashes = gear_hashes(np.frombuffer(data, np.uint8, n + length - 1, start))[ANCHOR - 1:]
        lowest = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < reach:
            # The lowest of ``covered`` anchors and of as many after them; the last step overlaps.
            step = min(covered, reach - covered)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered += step
        anchors = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        yield first + start, np.diff(np.append(first, n)), anchors[first] + start


def _in_same_group(*keys: np.ndarray) -> np.ndarray:
    """For sorted keys, whether each row has the keys of the row before it."""
    same = np.ones(len(keys[0]) - 1, bool)
    for key in keys:
        same &= key[1:] == key[:-1]
    return np.concatenate(([False], same))


def _slices(length: int, repeats: bool):
    """Task function: (id, text) to slices, named by digests of their anchor and of all their text.

    Of equal slices in one block of rows, only the earliest is given, so that
    a text with very many copies leaves few rows. With ``repeats``, the ranges
    of the others are given instead.
    """
    digest = xxhash.xxh3_64_intdigest

    def block(ids: list, places: list, anchors: list, contents: list) -> pa.RecordBatch:
        ids, places = np.repeat(np.array(ids, np.int64), [len(p) for p in places]), np.concatenate(places)
        anchors, contents = (np.array(values, np.uint64).view(np.int64) for values in (anchors, contents))
        order = np.lexsort((places, ids, contents, anchors))
        ids, places, anchors, contents = ids[order], places[order], anchors[order], contents[order]
        first = np.maximum.accumulate(np.where(_in_same_group(anchors, contents), 0, np.arange(len(ids))))
        later = (ids != ids[first]) | (places != places[first])
        if not repeats:
            rows = [column[~later] for column in (ids, places, anchors, contents)]
            return pa.RecordBatch.from_arrays(list(map(pa.array, rows)), names=["id", "place", "anchor", "content"])
        order = np.lexsort((places[later], ids[later]))
        ids, places = ids[later][order], places[later][order]
        starts = places // _PLACE
        ends = starts + places % _PLACE + length - 1
        # Neighbouring slices of a document overlap, so a copied passage becomes one range.
        joined = _in_same_group(ids) & (starts <= np.concatenate(([0], ends[:-1]))) if len(ids) else np.zeros(0, bool)
        begins = np.flatnonzero(~joined)
        lasts = np.append(begins[1:], len(ids))[:len(begins)] - 1
        return pa.RecordBatch.from_arrays([pa.array(ids[begins]), pa.array(starts[begins]), pa.array(ends[lasts])],
                                          names=["id", "start", "end"])

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, anchors, contents = [], [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = text.as_py()
                for first, count, anchor in anchored_runs(data, length):
                    ids.append(doc_id)
                    places.append(first * _PLACE + count)
                    anchors += [digest(data[a:a + ANCHOR]) for a in anchor.tolist()]
                    contents += [digest(data[a:b]) for a, b in
                                 zip(first.tolist(), (first + count + length - 1).tolist(), strict=True)]
                    if len(anchors) >= _ROWS:
                        yield block(ids, places, anchors, contents)
                        ids, places, anchors, contents = [], [], [], []
        if anchors:
            yield block(ids, places, anchors, contents)

    return slices


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each position, the last one before it with a smaller value; -1 without one."""
    found = np.arange(-1, len(values) - 1)
    todo = np.flatnonzero(found >= 0)
    while len(todo):
        # Whatever lies between a position and its candidate is larger, so the candidate's own candidate is next.
        todo = todo[values[found[todo]] > values[todo]]
        found[todo] = found[found[todo]]
        todo = todo[found[todo] >= 0]
    return found


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows at ``starts`` (ascending) have an equal one at an earlier start.

    The windows are put into suffix order by ranks of ever longer prefixes.
    The longest match of a window among earlier ones is with the nearest in
    that order, above or below, that starts earlier.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k:k + len(data)]
    ranks, covered = np.unique(words, return_inverse=True)[1].astype(np.int64), 8
    while covered < length:
        # The ranks of two prefixes, the second further on, give the rank of both together.
        step = min(covered, length - covered)
        later = np.append(ranks[step:], np.zeros(step, np.int64))
        keys = ranks * len(data) + later
        if covered + step == length:
            keys = keys[starts]
        ranks, covered = np.unique(keys, return_inverse=True)[1].astype(np.int64), covered + step
    order = np.argsort(ranks, kind="stable")
    above = nearest_smaller(order)
    below = len(order) - 1 - nearest_smaller(order[::-1])[::-1]
    found = np.zeros(len(starts), bool)
    for neighbour, exists in ((above, above >= 0), (below, below < len(order))):
        found[order[exists]] |= ranks[order[neighbour[exists]]] == ranks[order[exists]]
    return found


def _earlier_in_block(length: int):
    """Task function: slices sorted by anchor, id and place to the range of each that earlier slices have."""

    def block(rows: list[tuple]) -> pa.RecordBatch:
        texts = [text for _, _, _, text in rows]
        ends = np.cumsum([len(text) for text in texts])
        begins = ends - [len(text) for text in texts]
        counts = ends - begins - length + 1
        owner = np.repeat(np.arange(len(rows)), counts)
        starts = np.arange(len(owner)) + np.repeat(begins - np.cumsum(counts) + counts, counts)
        hit = np.flatnonzero(repeated_windows(np.frombuffer(b"".join(texts), np.uint8), starts, length))
        # All windows of a slice overlap in its anchor, so the ones found cover a single range.
        owners, first = np.unique(owner[hit], return_index=True)
        last = np.append(first[1:], len(hit)) - 1
        at = np.array([place // _PLACE for _, _, place, _ in rows], np.int64)[owners] - begins[owners]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([doc_id for _, doc_id, _, _ in rows], np.int64)[owners]),
             pa.array(starts[hit[first]] + at), pa.array(starts[hit[last]] + at + length)], names=["id", "start", "end"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if rows and row[:3] == rows[-1][:3]:
                    continue
                if size >= _BLOCK and row[0] != rows[-1][0]:
                    yield block(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield block(rows)

    return scan


def _windows(length: int):
    """Task function: slices to one row per window, named by 128 bits of its digest."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, doc_id, place, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for k in range(len(text) - length + 1):
                    h = xxhash.xxh3_128_digest(text[k:k + length])
                    rows.append((doc_id, place // _PLACE + k, h))
            ids, starts, digests = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                              pa.array(digests, pa.binary())], names=["id", "start", "digest"])

    return windows


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read back: smaller there than a checkpoint."""
    path = fresh_path(rows.sparkSession, "earlier-copies")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))


def earlier_copies(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   most_slices: int = MOST_SLICES) -> DataFrame:
    """``id, start, end``: ranges of UTF-8 bytes that together cover all strings of ``length`` bytes found earlier.

    Ranges of a document can overlap. Earlier means in a document with a
    smaller id, or at a smaller start in the same one; strings are judged on
    the texts as they are given. Ids must be integers. Rows without an id or
    text, and texts shorter than ``length``, have no ranges and are no one's
    source. Rows with equal ids count as one document, so the same place in
    them is not earlier. Other columns are not read.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR} bytes")
    ranges = "id long, start long, end long"
    texts = _texts(docs, id_col, text_col).where("id is not null").where(F.octet_length("text") >= length)
    nearby = texts.mapInArrow(_slices(length, repeats=True), ranges)
    order = F.rank().over(Window.partitionBy("anchor", "content").orderBy("id", "place"))
    slices = _stored(texts.mapInArrow(_slices(length, repeats=False), "id long, place long, anchor long, content long")
                     .select("id", "place", "anchor", (order > 1).alias("later")))
    start, size = F.expr(f"place div {_PLACE}"), F.expr(f"place % {_PLACE} + {length - 1}")
    copies = slices.where("later").select("id", start.alias("start"), (start + size).alias("end"))

    # Joined by another key than it is grouped by, the table is dealt out once more, and only then does
    # adaptive execution split the rows of an anchor that very many documents have.
    key = F.col("anchor").bitwiseXOR(F.lit(1))
    firsts = slices.where("not later")
    several = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key.alias("key"), "n")
    differing = (firsts.withColumn("key", key).join(several, "key")
                 .groupBy("id").agg(F.collect_list(F.struct("anchor", "place", "n")).alias("slices")))
    at = F.expr(f"cast(s.place div {_PLACE} + 1 as int)")
    differing = _stored(texts.join(differing, "id").select("id", "text", F.explode("slices").alias("s"))
                        .select("s.anchor", "id", "s.place", "s.n", F.substring(
                            "text", at, F.expr(f"cast(s.place % {_PLACE} + {length - 1} as int)")).alias("text")))
    row = ["anchor", "id", "place", "text"]
    by_anchor = (differing.where(F.col("n") <= most_slices).select(*row).repartition("anchor")
                 .sortWithinPartitions("anchor", "id", "place").mapInArrow(_earlier_in_block(length), ranges))
    windows = (differing.where(F.col("n") > most_slices).select(*row)
               .mapInArrow(_windows(length), "id long, start long, digest binary"))
    place = F.struct("id", "start")
    known = windows.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    by_window = (spread_lookup(windows, known, "digest", "id").where(place > F.col("first"))
                 .select("id", "start", (F.col("start") + length).alias("end")))
    return nearby.unionByName(copies).unionByName(by_anchor).unionByName(by_window)


def merged(spans: list[dict] | None) -> list[dict]:
    """The same bytes as ranges that neither overlap nor touch, in order."""
    done: list[dict] = []
    for span in sorted([] if spans is None else spans, key=lambda s: s["start"]):
        if done and span["start"] <= done[-1]["end"]:
            done[-1]["end"] = max(done[-1]["end"], span["end"])
        else:
            done.append({"start": span["start"], "end": span["end"]})
    return done


def _with_ranges(rows: DataFrame, docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    found = earlier_copies(docs, length, id_col, text_col)
    return rows.join(found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "id", "left")


def remove_earlier_copies(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the strings of ``length`` bytes that occur earlier; see ``earlier_copies``.

    All rows and columns stay; a character cut at a range's border goes with it.
    """
    cut = F.pandas_udf(lambda texts, spans: pd.Series(
        [t if s is None else without_spans(t, merged(s)) for t, s in zip(texts, spans, strict=True)], dtype=object), StringType())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (_with_ranges(rows, docs, length, id_col, text_col)
            .select(F.col("row").withField(text_col, cut(F.col(f"row.{text_col}"), "spans")).alias("row")).select("row.*"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: id, text and ranges to the figures of ``document_earlier_copies``."""
    for batch in batches:
        sizes, removed, runs, digests = [], [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data, at, kept = text.as_py() or b"", 0, hashlib.sha256()
            spans = merged(spans.as_py())
            for span in spans:
                kept.update(data[at:span["start"]])
                at = span["end"]
            kept.update(data[at:])
            sizes.append(len(data))
            removed.append(sum(s["end"] - s["start"] for s in spans))
            runs.append(len(spans))
            digests.append(kept.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(values, pa.int64()) for values in (sizes, removed, runs)), pa.array(digests, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def document_earlier_copies(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the ``documents`` table without the strings of 100 bytes that occur earlier.

    Gives the text's bytes, how many of them go and in how many runs, and the
    SHA-256 of the rest.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (_with_ranges(_texts(docs, "doc_id", "text"), docs, 100, "doc_id", "text").select("id", "text", "spans")
            .mapInArrow(_digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
