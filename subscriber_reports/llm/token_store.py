"""Token ids of a corpus as compressed shards that can be searched.

Documents are encoded in the order of their ids, each followed by an end
token, and the stream of token ids is cut at document borders into shards.
A shard holds its ids as a wavelet matrix: one bit-plane per bit of an id,
with running counts of set bits beside it. From that one value any token
can be read, a token's occurrences counted up to any position, and its k-th
occurrence found, without unpacking the rest.

Shards are rows of a zstd-compressed Parquet table: Spark commits whole
files only, so a lost executor leaves nothing half-written, and any store
that Spark can write will do.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from subscriber_reports.llm.byte_bpe import WordCache, read_spec, text_blocks
from subscriber_reports.session import fresh_path

_MAGIC = b"WVM1"
_HEADER = "<4sIQ"
#: Bits covered by one running count of set bits.
_BLOCK = 512

SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, tokens binary")


class WaveletMatrix:
    """A sequence of integers with access, rank and select in one pass over its bit-planes."""

    def __init__(self, n: int, zeros: list[int], planes: list[np.ndarray], counts: list[np.ndarray]):
        self.n, self.zeros, self.planes, self.counts = n, zeros, planes, counts

    @classmethod
    def build(cls, values: np.ndarray, levels: int) -> WaveletMatrix:
        zeros, planes, counts = [], [], []
        for level in range(levels - 1, -1, -1):
            ones = (values >> level & 1).astype(bool)
            packed = np.packbits(ones)
            packed = np.pad(packed, (0, -len(packed) % (_BLOCK // 8)))
            running = np.cumsum(np.bitwise_count(packed).reshape(-1, _BLOCK // 8).sum(axis=1), dtype=np.uint32)
            planes.append(packed)
            counts.append(np.concatenate((np.zeros(1, np.uint32), running)))
            low = np.compress(~ones, values)
            zeros.append(len(low))
            values = np.concatenate((low, np.compress(ones, values)))
        return cls(len(values), zeros, planes, counts)

    def to_bytes(self) -> bytes:
        head = struct.pack(_HEADER, _MAGIC, len(self.planes), self.n) + np.array(self.zeros, "<u8").tobytes()
        return head + b"".join(p.tobytes() + c.astype("<u4").tobytes()
                               for p, c in zip(self.planes, self.counts, strict=True))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, levels, n = struct.unpack_from(_HEADER, data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        zeros = np.frombuffer(data, "<u8", levels, struct.calcsize(_HEADER)).tolist()
        blocks, at = -(-n // _BLOCK), struct.calcsize(_HEADER) + 8 * levels
        planes, counts = [], []
        for _ in range(levels):
            planes.append(np.frombuffer(data, np.uint8, blocks * _BLOCK // 8, at))
            counts.append(np.frombuffer(data, "<u4", blocks + 1, at := at + blocks * _BLOCK // 8))
            at += 4 * (blocks + 1)
        return cls(n, zeros, planes, counts)

    def _ones(self, level: int, i: int) -> int:
        """Set bits of a plane before position i."""
        block, plane = i // _BLOCK, self.planes[level]
        found = int(self.counts[level][block])
        found += int(np.bitwise_count(plane[block * _BLOCK // 8:i // 8]).sum())
        return found + (int(plane[i // 8]) >> (8 - i % 8)).bit_count() if i % 8 else found

    def access(self, i: int) -> int:
        """The value at position i."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> (7 - i % 8) & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end``, or in all."""
        if value >> len(self.planes):
            return 0
        start, end = self._range(value, self.n if end is None else end)
        return end - start

    def select(self, value: int, k: int) -> int:
        """Position of the k-th occurrence of ``value``, counted from 0."""
        if not 0 <= k < self.rank(value):
            raise IndexError(k)
        i = self._range(value, self.n)[0] + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - level) & 1
            wanted = i - self.zeros[level] if bit else i
            low, high = 0, self.n
            while low < high:
                middle = (low + high) // 2
                before = self._ones(level, middle + 1)
                if (before if bit else middle + 1 - before) > wanted:
                    high = middle
                else:
                    low = middle + 1
            i = low
        return i

    def decode(self) -> np.ndarray:
        """All values in order."""
        values = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n).view(bool)
            upper = np.empty_like(values)
            upper[np.flatnonzero(~ones)] = values[:self.zeros[level]]
            upper[np.flatnonzero(ones)] = values[self.zeros[level]:] | (1 << (len(self.planes) - 1 - level))
            values = upper
        return values


def encoder(spec: str) -> tuple[WordCache, np.dtype, int]:
    """Encodes texts to the bytes of their token ids; the ids' type and number of bits."""
    tokenizer = Tokenizer.from_str(spec)
    levels = max(tokenizer.get_vocab_size() - 1, 1).bit_length()
    kind = np.dtype("<u2" if levels <= 16 else "<u4")
    model = tokenizer.model

    packed = [id.to_bytes(kind.itemsize, "little") for id in range(1 << levels)]

    added = [t["content"] for t in json.loads(spec)["added_tokens"]]
    return WordCache(added, lambda word: b"".join([packed[t.id] for t in model.tokenize(word)]),
                     lambda token: packed[tokenizer.token_to_id(token)], b"".join), kind, levels


def encode_documents(cache: WordCache, texts: pa.Array, end: bytes) -> list[memoryview]:
    """The bytes of each text's token ids, with ``end`` behind them."""
    pieces, places, starts = cache.of_pieces(texts)
    places = np.insert(places, starts[1:], len(pieces))
    joined = pa.array([*pieces, end], pa.large_binary()).take(pa.array(places))
    # One end token was put behind each text before.
    borders = np.frombuffer(joined.buffers()[1], np.int64)[starts + np.arange(len(starts))].tolist()
    ids = memoryview(joined.buffers()[2])
    return [ids[a:b] for a, b in zip(borders, borders[1:], strict=False)]


def _write_shards(shared, end_id: int, shard_tokens: int):
    """Task function: (id, text) in order to shards."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "encoder" not in state:
            state["encoder"] = encoder(state["spec"])
        cache, kind, levels = state["encoder"]
        end, part = np.array([end_id], kind).tobytes(), TaskContext.get().partitionId()
        ids: list[int | None] = []
        encoded: list[memoryview] = []
        shard = size = 0

        def finished() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(encoded), kind)
            lengths = [len(e) // kind.itemsize for e in encoded]
            columns = [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(values)], pa.int64()),
                       pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                       pa.array([WaveletMatrix.build(values, levels).to_bytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(
                columns, names=["part", "shard", "n_tokens", "doc_ids", "doc_tokens", "tokens"])

        for block in (block for batch in batches for block in text_blocks(batch, 1)):
            for doc_id, tokens in zip(block.column(0).to_pylist(), encode_documents(cache, block.column(1), end), strict=True):
                ids.append(doc_id)
                encoded.append(tokens)
                size += len(tokens) // kind.itemsize
                if size >= shard_tokens:
                    yield finished()
                    ids, encoded, shard, size = [], [], shard + 1, 0
        if ids:
            yield finished()

    return encode


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", shard_tokens: int = 1 << 20) -> None:
    """Encode ``docs`` in ascending order of their ids and write them as shards to ``path``.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file, read on the
    driver only. ``end_id`` follows every document. A NULL text is empty;
    rows without an id come first; rows with equal ids are ordered by a hash
    of their texts. A shard closes with the document that fills it.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"spec": read_spec(tokenizer)})
    keys = [F.col("id"), F.xxhash64("text")]
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .mapInArrow(_write_shards(shared, end_id, shard_tokens), SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, shard, doc_ids, lengths, tokens in zip(*batch.columns, strict=True):
            ids = WaveletMatrix.from_bytes(tokens.as_py()).decode().astype("<u4")
            ends = np.cumsum(lengths.values.to_numpy())
            starts = np.concatenate(([0], ends[:-1]))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part.as_py()), pa.int32()), pa.array(np.full(n, shard.as_py()), pa.int32()),
                 doc_ids.values, pa.array(starts, pa.int64()), lengths.values, pa.array(sums, pa.int64())],
                names=["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: one row per stored document, from the shards' own token ids.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    found = shards.select("part", "shard", "doc_ids", "doc_tokens", "tokens").mapInArrow(
        _read_documents, "part int, shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(firsts, ["part", "shard"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def store_documents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to a new token store in the shared folder and return its index.

    Uses the 50k byte-level vocabulary in ``TOKENIZER_DIR`` and id 2 as the
    end of every document.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "token-store")
    write_token_store(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_index(spark, path)


def document_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table as a token store, read back per document."""
    return store_documents(spark.read.parquet(f"{folder}/documents.parquet"))
