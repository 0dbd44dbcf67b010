"""Benchmark passages inside training documents.

The benchmark's word windows form a hash set that is broadcast to the
tasks. A document's words are looked up in the benchmark's vocabulary, and
wherever a whole window consists of such words, the window itself is looked
up word for word. A benchmark too large for one broadcast is worked through
in blocks of a bounded number of windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from subscriber_reports.session import shared_dir

#: Upper-case ASCII becomes lower case; ASCII other than letters and digits separates words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: The same words for Spark, before A-Z become lower case.
_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Benchmark words whose windows are broadcast together: under 400 bytes each in every Python worker.
BLOCK_WORDS = 500_000
#: Bytes of these words; only very long words reach it first.
BLOCK_BYTES = 16 << 20
#: Windows of one item that stay together; longer items are dealt over the blocks in pieces.
PIECE_WINDOWS = 4096


def normalised_words(text: str | None) -> list[bytes]:
    """The text's words: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def window_set(items: list[tuple], window: int) -> dict:
    """The windows of benchmark items, as sequences of word numbers, and which items have them."""
    vocabulary: dict[bytes, int] = {}
    windows: dict[int, dict[bytes, frozenset]] = {}
    alone: dict = {}
    for item, text in items:
        # Most windows belong to one item; they share its set.
        own = alone.setdefault(item, frozenset([item]))
        numbers = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in normalised_words(text)], np.int32)
        length = min(window, len(numbers))
        for start in range(len(numbers) - length + 1 if length else 0):
            known, key = windows.setdefault(length, {}), numbers[start:start + length].tobytes()
            before = known.get(key, own)
            known[key] = before if item in before else before | own
    return {"vocabulary": vocabulary, "windows": windows}


def find_windows(text: str | None, known: dict) -> tuple[int, np.ndarray, set]:
    """Number of words, a mark for each word inside a known window, and the items found."""
    get = known["vocabulary"].get
    numbers = np.array([get(w, 0) for w in normalised_words(text)], np.int32)
    hit, found = np.zeros(len(numbers), bool), set()
    unknown = np.concatenate(([0], np.cumsum(numbers == 0)))
    for length, windows in known["windows"].items():
        if length > len(numbers):
            continue
        for start in np.flatnonzero(unknown[length:] == unknown[:-length]).tolist():
            items = windows.get(numbers[start:start + length].tobytes())
            if items:
                hit[start:start + length] = True
                found |= items
    return len(numbers), hit, found


def _blocks(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[Broadcast]:
    """Window sets of bounded size that together cover the benchmark.

    Pieces of a long item overlap by a window less one word, so that they
    have the item's windows and no others.
    """
    words = benchmark.select(F.col(id_col).cast("string").alias("item"),
                             F.regexp_extract_all(F.col(text_col), F.lit(_WORDS), F.lit(0)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)), F.lit(PIECE_WINDOWS))
    items = (words.select("item", "words", F.explode(starts).alias("start"))
             .select("item", F.array_join(F.slice("words", F.col("start"), F.lit(PIECE_WINDOWS + window - 1)), " ").alias("text"))
             .distinct())
    size = items.agg(F.sum(F.regexp_count("text", F.lit(_WORDS))), F.sum(F.octet_length("text"))).first()
    n = max(-(-(size[0] or 0) // BLOCK_WORDS), -(-(size[1] or 0) // BLOCK_BYTES), 1)
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    for k in range(n):
        rows = items.where(block == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(window_set([(r.item, r.text) for r in rows], window))


def _spans(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _scan(known: Broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_windows(text.as_py(), known.value) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([n for n, _, _ in found], pa.int64()),
                 pa.array([_spans(hit) for _, hit, _ in found], pa.list_(_SPAN)),
                 pa.array([sorted(items, key=lambda i: (i is not None, i)) for _, _, items in found],
                          pa.list_(pa.string()))],
                names=["id", "text_hash", "n_words", "spans", "items"])

    return scan


def _merged(spans):
    """Sorted, non-overlapping spans covering the same words."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.lit([]).cast("array<struct<start:bigint,end:bigint>>"), add)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``<id_col>, n_words, spans, items``: benchmark windows found in each row of ``docs``.

    A window is ``window`` consecutive words of a benchmark item; an item
    with fewer words is one window. ``spans`` are the ranges of word
    positions inside found windows, ``items`` the items' ids as sorted
    strings (NULL first for items without an id). A NULL text has no words.
    Repeated rows give repeated results; other columns are not read.
    """
    shape = "id {}, text_hash long, n_words long, spans array<struct<start:long,end:long>>, items array<string>".format(
        docs.select(id_col).schema[0].dataType.simpleString())
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col))
    found = [rows.mapInArrow(_scan(known), shape) for known in _blocks(benchmark, window, item_col, item_text_col)]
    result = found[0]
    if len(found) > 1:
        # Equal texts have equal findings, so id and text hash bring a document's blocks together.
        others = found[1].where("size(items) > 0")
        for more in found[2:]:
            others = others.unionByName(more.where("size(items) > 0"))
        others = others.groupBy("id", "text_hash").agg(F.flatten(F.collect_set("spans")).alias("more_spans"),
                                                       F.flatten(F.collect_set("items")).alias("more_items"))
        result = (result.alias("a").join(others.alias("b"), F.expr(
            "a.id <=> b.id and a.text_hash = b.text_hash"), "left").select(
            "a.id", "n_words", _merged(F.concat("spans", F.coalesce("more_spans", F.array()))).alias("spans"),
            F.array_sort(F.array_union("items", F.coalesce("more_items", F.array()))).alias("items")))
    return result.select(F.col("id").alias(id_col), "n_words", "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the documents in which a benchmark window occurs. Columns stay as they are."""
    shared_dir(docs.sparkSession)
    for k, known in enumerate(_blocks(benchmark, window, item_col, item_text_col)):
        # One block's windows in a task at a time.
        docs = (docs.checkpoint() if k else docs).where(_clean(known)(F.col(text_col)))
    return docs


def _clean(known: Broadcast):
    @F.pandas_udf(BooleanType())
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not find_windows(t, known.value)[2] for t in texts], dtype=bool)

    return clean


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of the ``documents`` table with 10-word windows of the ``benchmark`` table.

    Counts each document's words, words inside benchmark windows and
    benchmark items found, and gives a digest of the comma-joined item ids.
    """
    found = benchmark_overlap(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
