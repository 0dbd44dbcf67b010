"""Passages repeated across documents, by content-defined chunks.

A gear hash rolls over a text's bytes, and the text is cut after each word
where the hash is higher than after all words nearby. A cut depends on the
words around it alone, so the same passage is cut alike wherever it stands,
and an insertion moves no cut but those next to it. Chunks meet by digest;
consecutive chunks that other documents have too form a repeated passage once
they have enough words together, so that stock phrases and chance digests do
not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: One random 32-bit number per byte value.
_GEAR = np.random.default_rng(seed=20240201).integers(0, 1 << 32, 256, dtype=np.uint32)
#: Bits that the hash moves up by with each byte when texts are cut: it covers the last 8 bytes.
_SHIFT = 4
#: A cut's hash is the highest among so many words on either side: chunks have twice that and one more on average.
_REACH = 3
#: Bytes of a run without blanks that count as one word.
_WORD_BYTES = 32
#: Chunks handed over at a time.
_ROWS = 1 << 18


def gear_hashes(data: np.ndarray, shift: int = 1) -> np.ndarray:
    """The rolling hash after each byte: ``h = (h << shift) + gear[byte]`` in 32 bits, for all bytes at once."""
    hashes, covered = _GEAR[data], 1
    while covered * shift < 32:
        # Each step doubles the number of bytes that a hash covers.
        earlier = hashes[:-covered] << np.uint32(covered * shift)
        hashes = hashes.copy()
        hashes[covered:] += earlier
        covered *= 2
    return hashes


def word_ends(data: np.ndarray) -> np.ndarray:
    """Where words end: runs without blanks, single Chinese characters or kana, and every 32 bytes of longer runs."""
    filled = data > 0x20
    # UTF-8 writes these characters with three bytes, the first of them from E3 to E9.
    begins = filled & (~np.concatenate(([False], filled[:-1])) | ((data >= 0xE3) & (data <= 0xE9)))
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(filled & np.concatenate((~filled[1:] | begins[1:], [True]))) + 1
    more = (ends - starts - 1) // _WORD_BYTES
    if not more.any():
        return ends
    part = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    return np.sort(np.concatenate((ends, np.repeat(starts, more) + part * _WORD_BYTES)))


def chunk_ends(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of a text end, the last at the text's end, and the number of words in each."""
    if not data:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    values = np.frombuffer(data, np.uint8)
    words = word_ends(values)
    hashes = gear_hashes(values, _SHIFT)[words - 1]
    n, around = len(hashes), np.pad(hashes, _REACH)
    top = np.ones(n, bool)
    for k in range(1, _REACH + 1):
        top &= (hashes > around[_REACH - k:_REACH - k + n]) & (hashes >= around[_REACH + k:_REACH + k + n])
    cuts = np.flatnonzero(top)
    ends, counted = words[cuts], cuts + 1
    if not len(ends) or ends[-1] < len(data):
        ends, counted = np.append(ends, len(data)), np.append(counted, n)
    return ends, np.diff(counted, prepend=0)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: (id, text) to one row per chunk."""
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, [len(e) for e in ends])), pa.array(np.concatenate(starts).astype(np.int32)),
             pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(words).astype(np.int32)),
             pa.array(np.array(digests, np.uint64).view(np.int64))], names=["id", "start", "end", "words", "digest"])

    ids, starts, ends, words, digests = [], [], [], [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = text.as_py().encode()
            last, counted = chunk_ends(data)
            first = np.concatenate(([0], last[:-1]))
            ids.append(doc_id)
            starts.append(first)
            ends.append(last)
            words.append(counted)
            digests += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            if len(digests) >= _ROWS:
                yield rows()
                ids, starts, ends, words, digests = [], [], [], [], []
    if digests:
        yield rows()


def runs(starts: np.ndarray, ends: np.ndarray, words: np.ndarray, min_words: int) -> list[dict]:
    """Join adjoining chunks, sorted by start, and keep what has enough words."""
    if not len(starts):
        return []
    first = np.concatenate(([0], np.flatnonzero(starts[1:] > ends[:-1]) + 1))
    last = np.append(first[1:], len(ends)) - 1
    enough = np.add.reduceat(words, first) >= min_words
    return [{"start": a, "end": b} for a, b in zip(starts[first[enough]].tolist(), ends[last[enough]].tolist(), strict=True)]


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _passages(min_words: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, repeats = [], []
            for doc_id, chunks in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                start, end, words, first_id = (chunks.values.field(k).to_numpy() for k in range(4))
                order = np.argsort(start, kind="stable")
                start, end, words, earlier = start[order], end[order], words[order], first_id[order] < doc_id
                shared.append(runs(start, end, words, min_words))
                repeats.append(runs(start[earlier], end[earlier], words[earlier], min_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared, _SPANS), pa.array(repeats, _SPANS)], names=["id", "shared", "repeats"])

    return join


def repeated_passages(docs: DataFrame, min_words: int = 24, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``<id_col>, shared, repeats``: the documents that have long passages in common with others.

    Both columns are byte ranges of the UTF-8 text, in order. ``shared`` are
    the passages that some other document has too; ``repeats`` are those that
    documents with smaller ids have, so that they can go without losing the
    text. Ranges cover whole chunks, about 7 words each, so some words at
    either end of a passage lie outside. Stretches of chunks with fewer than
    ``min_words`` do not count; at 24, a passage of 51 words is found
    wherever its chunks lie. Ids must be integers; rows without an id or
    text are passed over, and rows with equal ids count as one document.
    Other columns are not read.
    """
    chunks = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .where("id is not null and text <> ''")
              .mapInArrow(_chunks, "id long, start int, end int, words int, digest long"))
    known = (chunks.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
             .where("first_id < last_id").select("digest", "first_id"))
    return (chunks.join(known, "digest").groupBy("id").agg(F.collect_list(F.struct("start", "end", "words", "first_id")).alias("chunks"))
            .mapInArrow(_passages(min_words),
                        "id long, shared array<struct<start:int,end:int>>, repeats array<struct<start:int,end:int>>")
            .where("size(shared) > 0").withColumnRenamed("id", id_col))


def without_spans(text: str | None, spans) -> str | None:
    """The text less some byte ranges; a character cut at a range's border goes with it."""
    if text is None or spans is None or len(spans) == 0:
        return text
    data, at, kept = text.encode(), 0, []
    for span in spans:
        kept.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*kept, data[at:]]).decode(errors="ignore")


def remove_repeats(docs: DataFrame, min_words: int = 24, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with each repeated passage left in the document with the smallest id only.

    All rows and columns stay; a copy of an earlier document keeps an empty text.
    """
    cut = F.pandas_udf(lambda texts, spans: pd.Series([*map(without_spans, texts, spans)], dtype=object), StringType())
    found = repeated_passages(docs, min_words, id_col, text_col).select(F.col(id_col).alias("id"), "repeats")
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (rows.join(found, "id", "left")
            .select(F.col("row").withField(text_col, cut(F.col(f"row.{text_col}"), "repeats")).alias("row"))
            .select("row.*"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the ``documents`` table that share passages of about 35 words or more with others.

    Gives the shared byte ranges, those that earlier documents have already,
    and the bytes of both.
    """
    def size(spans: str):
        return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])

    found = repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", size("shared").alias("shared_bytes"), size("repeats").alias("repeated_bytes"),
                        "shared", "repeats")
