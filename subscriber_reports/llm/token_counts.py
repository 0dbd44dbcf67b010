"""Exact token counts of byte-level BPE tokenizers, without encoding.

The number of tokens of a word is its number of bytes less the number of
merges the vocabulary allows, so no token id is ever looked up.
"""

from __future__ import annotations

import json
import os
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from subscriber_reports.llm.byte_bpe import WordCache, read_spec


def merged_length(symbols: str, merges: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once no adjacent pair can be merged.

    The symbols form a linked list and a heap holds the pairs that can
    merge. The lowest rank goes first, the leftmost of equal ranks; entries
    whose pair has changed meanwhile are passed over.
    """
    parts: list[str | None] = list(symbols)
    n = left = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(merges[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in merges]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if parts[i] is None or j == n or merges.get((parts[i], parts[j])) != rank:
            continue
        parts[i] += parts[j]
        parts[j] = None
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (pair := (parts[i], parts[k])) in merges:
                heappush(heap, (merges[pair], i))
        if (h := before[i]) >= 0 and (pair := (parts[h], parts[i])) in merges:
            heappush(heap, (merges[pair], h))
    return left


def token_counter(spec: str) -> WordCache:
    """Counts tokens of texts; an added token inside a text counts as one."""
    loaded = json.loads(spec)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in loaded["model"]["merges"])
    merges = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    return WordCache([t["content"] for t in loaded["added_tokens"]],
                     lambda word: merged_length(word, merges), lambda token: 1, sum)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``<id_col>, n_bytes, n_tokens, over_limit``: one row per row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file, read on the
    driver only. A NULL text counts as an empty one. Whole texts are counted,
    without begin or end tokens. Other columns of ``docs`` are not read.
    """
    # A broadcast value lives as long as a Python worker, and so does the word cache kept in it.
    shared = docs.sparkSession.sparkContext.broadcast({"spec": read_spec(tokenizer)})

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        state = shared.value
        if "counter" not in state:
            state["counter"] = token_counter(state["spec"])
        of_text = state["counter"].of_text
        return pd.Series([of_text(t) if t else 0 for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                        count(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the ``documents`` table with the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
