"""Token counts and stored token ids against the tokenizers library."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from subscriber_reports.llm import byte_bpe
from subscriber_reports.llm.byte_bpe import STRETCHES, WORDS, WordCache, distinct_pieces, read_spec, text_blocks
from subscriber_reports.llm.token_counts import token_counts
from subscriber_reports.llm.token_store import WaveletMatrix, encode_documents, encoder, read_token_index, write_token_store
from tests.llm.rows import ODD, documents, text

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [*ODD, "a   b \n\n  c", "x<|endoftext|> y  <|endoftext|>", "\x1c!\x1c!  \x1d a", "don't  we'll 're ½ Ⅷ",
         "नमस्ते 　 z", "!" * 3000, "ab" * 3000, " \t\n a\r\n\r\n b\xa0\xa0c \x85 d"]


@pytest.fixture(scope="module")
def encoded():
    found = Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return [e.ids for e in found]


def test_counts_match_the_library(spark, encoded):
    docs = documents(spark, TEXTS, n_tokens="clash", n_bytes="clash")
    got = {r.doc_id: tuple(r)[1:] for r in token_counts(docs, VOCABULARY).collect()}
    assert got == {i: (len((t or "").encode()), len(ids), len(ids) > 512)
                   for i, (t, ids) in enumerate(zip(TEXTS, encoded, strict=True))}
    assert token_counts(docs.where("false"), VOCABULARY).count() == 0


def test_stretches_never_cut_a_word():
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choices("ab Zé'’.,!_-\t\n \x1c\u3000½Ⅷ9ñs tre²%…\x85", k=draw.randint(0, 14)))
        assert [w for stretch in STRETCHES.findall(text) for w in WORDS.findall(stretch)] == WORDS.findall(text)


def test_pieces_never_cut_a_word():
    draw = random.Random(6)
    texts = [None, "", *("".join(draw.choices("ab Zé'’.,!_-\t\n \x1c\u3000\u2009½Ⅷ9ñs tre²%…\x85日", k=draw.randint(0, 14)))
                         for _ in range(20_000)), ""]
    for column in (pa.array(texts), pa.array(texts).slice(1, 50), pa.array([None, ""], pa.string())):
        pieces, places, starts = distinct_pieces(column)
        assert len(set(pieces)) == len(pieces)
        for text_, a, b in zip(column.to_pylist(), starts, starts[1:], strict=False):
            found = [pieces[k] for k in places[a:b]]
            assert "".join(found) == (text_ or "")
            assert [w for piece in found for w in WORDS.findall(piece)] == WORDS.findall(text_ or "")


def test_blocks_of_texts_encode_like_the_library(monkeypatch, encoded):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 500)
    cache, kind, _ = encoder(read_spec(VOCABULARY))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(TEXTS))), pa.array(TEXTS)], names=["id", "text"])
    blocks = list(text_blocks(batch, 1))
    assert len(blocks) > 2
    got = [np.frombuffer(ids, kind).tolist() for block in blocks
           for ids in encode_documents(cache, block.column(1), np.array([2], kind).tobytes())]
    assert got == [[*ids, 2] for ids in encoded]


@pytest.mark.parametrize("letters,length", [("abcdefghijklmnop", 8), ("一二三四五六七八", 300), ("一二三四五六七八", 40)])
def test_remembered_words_stay_within_their_limit(monkeypatch, letters, length):
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 1 << 20)
    draw = random.Random(7)
    cache = WordCache([], lambda word: word.encode(), lambda token: b"", b"".join)
    tracemalloc.start()
    try:
        for _ in range(20_000):
            cache.of_text("".join(draw.choices(letters, k=length)) + ".")
        assert tracemalloc.get_traced_memory()[1] < 3 << 20
    finally:
        tracemalloc.stop()


def test_refuses_other_kinds_of_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts(documents(spark, ["a"]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_stored_ids_read_back(spark, encoded, tmp_path):
    docs = documents(spark, TEXTS, part="clash", tokens="clash").orderBy("text")
    write_token_store(docs, str(tmp_path / "store"), VOCABULARY, end_id=2, shard_tokens=1000)
    got = {r.doc_id: tuple(r)[1:] for r in read_token_index(spark, str(tmp_path / "store")).collect()}
    start = 0
    for i, ids in enumerate(encoded):
        ids = np.array([*ids, 2], "<u4")
        assert got.pop(i) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got


def test_store_of_an_empty_or_repeating_table(spark, tmp_path):
    docs = documents(spark, [text(1, 5), text(2, 5)])
    write_token_store(docs.where("false"), str(tmp_path / "none"), VOCABULARY, end_id=2)
    assert read_token_index(spark, str(tmp_path / "none")).count() == 0
    again = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null as long) as doc_id", "text"))
    write_token_store(again, str(tmp_path / "again"), VOCABULARY, end_id=2)
    rows = sorted(read_token_index(spark, str(tmp_path / "again")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 0, 0, 1, 1]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_wavelet_matrix(n):
    values = np.random.default_rng(n).integers(0, 37, n).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 6).to_bytes())
    assert (matrix.decode() == values).all()
    for i in range(0, n, max(n // 40, 1)):
        value = int(values[i])
        assert matrix.access(i) == value
        assert matrix.rank(value, i) == (values[:i] == value).sum()
        assert matrix.select(value, matrix.rank(value, i)) == i
    assert matrix.rank(40) == matrix.rank(1000) == 0
    with pytest.raises(IndexError):
        matrix.select(3, matrix.rank(3))
