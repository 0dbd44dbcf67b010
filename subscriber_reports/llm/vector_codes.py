"""Compressing vectors to a few bytes by codebooks fitted in exact integers.

Every vector is cut into parts, and each part is replaced by the number of
the nearest entry in that part's codebook. Codebooks are fitted by Lloyd's
rounds: assign all parts, then move each entry to the mean of its parts.

From the second assignment on, most entries no longer move. A part whose
entry stayed where it was keeps its stored distance and is compared with the
moved entries alone; only parts whose entry moved look at the whole codebook.
All components are integers, so distances are exact and ties always go to the
lower entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from subscriber_reports.operators.joins import spread_lookup
from subscriber_reports.session import shared_dir

#: Components are scaled by this before they are rounded down.
SCALE = 256
#: Scaled components are held within this size, so that squared distances stay exact in doubles.
LARGEST = 1 << 20

#: For each vector length, one matrix of entries (rows) per part.
Codebooks = dict[int, list[np.ndarray]]


def part_edges(length: int, parts: int) -> list[int]:
    """Where the parts of a vector begin and end; equal parts if the length allows."""
    return [k * length // parts for k in range(parts + 1)]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the first of the nearest entries and the squared distance to it."""
    points, entries = points.astype(np.float64), entries.astype(np.float64)
    distances = (points ** 2).sum(1)[:, None] - 2 * points @ entries.T + (entries ** 2).sum(1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(points)), best].astype(np.int64)


def reassign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
             distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` after some entries have moved, given the earlier codes and distances."""
    codes, distances = codes.copy(), distances.copy()
    lost = moved[codes]
    if lost.any():
        codes[lost], distances[lost] = nearest(points[lost], entries)
    stayed, active = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(stayed) and len(active):
        found, distance = nearest(points[stayed], entries[active])
        found = active[found]
        better = (distance < distances[stayed]) | ((distance == distances[stayed]) & (found < codes[stayed]))
        codes[stayed[better]], distances[stayed[better]] = found[better], distance[better]
    return codes, distances


def _matrices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A list column as matrices: for each length, the rows that have it and their values."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values, starts = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, values[starts[rows][:, None] + np.arange(length)]


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), kind))


def _assign(books: Codebooks, parts: int, moved: dict[int, list[np.ndarray]] | None):
    """Task function: rows with a ``vector``, and after the first round ``codes`` and ``distances``, to rows with new ones."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = (np.zeros((batch.num_rows, parts), np.int64) for _ in range(2))
            if moved is not None:
                codes, distances = (batch.column(name).flatten().to_numpy().reshape(-1, parts).astype(np.int64)
                                    for name in ("codes", "distances"))
                codes, distances = codes.copy(), distances.copy()
            for length, rows, vectors in _matrices(batch.column("vector")):
                edges = part_edges(length, parts)
                for p, entries in enumerate(books[length]):
                    points = vectors[:, edges[p]:edges[p + 1]]
                    codes[rows, p], distances[rows, p] = nearest(points, entries) if moved is None else reassign(
                        points, entries, moved[length][p], codes[rows, p], distances[rows, p])
            kept = [batch.column(name) for name in ("id", "row", "vector")]
            yield pa.RecordBatch.from_arrays([*kept, _lists(codes, pa.int32()), _lists(distances, pa.int64())],
                                             names=["id", "row", "vector", "codes", "distances"])

    return assign


def _totals(sizes: dict[int, int], parts: int):
    """Task function: the sum and number of parts of every entry, as numbered slots of each vector length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {length: np.zeros(size * (length + parts), np.int64) for length, size in sizes.items()}
        for batch in batches:
            codes = batch.column("codes").flatten().to_numpy().reshape(-1, parts)
            for length, rows, vectors in _matrices(batch.column("vector")):
                edges, size, sums = part_edges(length, parts), sizes[length], []
                members = [codes[rows, p][None, :] == np.arange(size)[:, None] for p in range(parts)]
                for p, member in enumerate(members):
                    sums.append((member.astype(np.float64) @ vectors[:, edges[p]:edges[p + 1]]).ravel())
                totals[length] += np.concatenate([*sums, *(m.sum(1) for m in members)]).astype(np.int64)
        for length, slots in totals.items():
            used = np.flatnonzero(slots)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), length)), pa.array(used), pa.array(slots[used])],
                                             names=["length", "slot", "total"])

    return add


def moved_entries(assigned: DataFrame, books: Codebooks, parts: int) -> tuple[Codebooks, dict[int, list[np.ndarray]]]:
    """Codebooks with every used entry at the rounded-down mean of its parts, and marks on the entries that changed."""
    sizes = {length: len(book[0]) for length, book in books.items()}
    slots = {length: np.zeros(size * (length + parts), np.int64) for length, size in sizes.items()}
    for row in (assigned.select("vector", "codes").mapInArrow(_totals(sizes, parts), "length long, slot long, total long")
                .groupBy("length", "slot").agg(F.sum("total").alias("total")).collect()):
        slots[row.length][row.slot] = row.total
    new, moved = {}, {}
    for length, book in books.items():
        edges, size = part_edges(length, parts), sizes[length]
        counts = slots[length][size * length:].reshape(parts, size)
        new[length] = []
        for p, entries in enumerate(book):
            sums = slots[length][size * edges[p]:size * edges[p + 1]].reshape(size, -1)
            used = counts[p][:, None] > 0
            new[length].append(np.where(used, sums // np.maximum(counts[p][:, None], 1), entries))
        moved[length] = [(a != b).any(1) for a, b in zip(book, new[length], strict=True)]
    return new, moved


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id",
                     vector_col: str = "embedding", keep: Sequence[str] = ()) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks to all vectors and return ``id, row, vector, codes, distances`` with them.

    ``vector`` holds the components times 256, rounded down; ``codes`` the
    entry of each part, from 0; ``distances`` the squared distance of each
    part to its entry; ``row`` the columns named in ``keep``. Vectors that are
    NULL or hold a NULL, NaN or infinite component are left out. Components
    beyond 4,096 count as 4,096.

    Codebooks start from the vectors with the smallest ids (rows without an id
    first, equal ids by their components). Vectors of different lengths have
    codebooks of their own. Where a length is no multiple of ``parts``, parts
    differ by one component at most. Repeated rows count as often as they
    occur.
    """
    shared_dir(vectors.sparkSession)
    scaled = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(
        F.greatest(F.lit(-2.0 * LARGEST), F.least(F.lit(2.0 * LARGEST), x * SCALE))))).cast("int"))
    kept = F.struct(F.lit(0).alias("_"), *[F.col(f"`{name}`") for name in keep]).alias("row")
    usable = (vectors.select(F.col(id_col).alias("id"), kept, F.col(vector_col).cast("array<double>").alias("vector"))
              .where("vector is not null")
              .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
              .withColumn("vector", scaled))
    ranked = usable.select("vector", F.size("vector").alias("length"), F.expr(
        "row_number() over (partition by size(vector) order by id, vector)").alias("n")).where(F.col("n") <= entries)
    first: dict[int, list] = {}
    for row in sorted(ranked.collect(), key=lambda r: (r.length, r.n)):
        first.setdefault(row.length, []).append(row.vector)
    books: Codebooks = {}
    for length, rows in first.items():
        matrix, edges = np.array(rows, np.int64).reshape(len(rows), length), part_edges(length, parts)
        books[length] = [matrix[:, a:b] for a, b in zip(edges, edges[1:], strict=False)]
    schema = StructType([*usable.schema.fields, StructField("codes", ArrayType(IntegerType())),
                         StructField("distances", ArrayType(LongType()))])
    assigned, moved = usable.mapInArrow(_assign(books, parts, None), schema), None
    for _ in range(rounds):
        assigned = assigned.checkpoint()
        books, moved = moved_entries(assigned, books, parts)
        assigned = assigned.mapInArrow(_assign(books, parts, moved), schema)
    return assigned, books


def codebook_digest(book: list[np.ndarray]) -> str:
    """SHA-256 of all components of one length's codebooks as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for entries in book for x in entries.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table as 16 one-byte codes a vector, with each vector's error and that of its label.

    ``codebooks_sha256`` names the codebooks with which the codes are to be read.
    """
    coded, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), keep=["label"])
    digests = F.lit("")
    for length, book in books.items():
        digests = F.when(F.size("vector") == length, F.lit(codebook_digest(book))).otherwise(digests)
    hexadecimal = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    # Rows without a label belong together, so the key is never NULL.
    label = F.coalesce(F.concat(F.lit("="), F.col("row.label").cast("string")), F.lit(""))
    rows = coded.select(F.col("id").alias("vec_id"), hexadecimal.alias("code"), label.alias("label"),
                        F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"),
                        digests.alias("codebooks_sha256")).checkpoint()
    sums = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    return spread_lookup(rows, sums, "label", "vec_id").select("vec_id", "code", "error", "label_error",
                                                               "codebooks_sha256")
