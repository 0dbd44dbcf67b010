"""Near-duplicate embeddings by product quantisation.

Vectors of a label are compared in one task, or in one for each of a few
coarse cells where a label has more than a task can hold. Only vectors near
the border between two cells are sent to both, so what is shuffled grows with
the vectors and not with the comparisons.

Within a task, vectors are sorted into inverted lists by their nearest
centroid, and what is left after the centroid is coded by subspace: each part
of the residual becomes the number of its nearest codeword. A query visits
every list that can hold a partner, reads approximate distances to the list's
members from a table of its own distances to all codewords, and compares
exactly with those that may be close enough.

All steps keep every true partner: the cells and lists to visit follow from
the distance to the borders between centroids, and each member carries the
length that its code leaves out. Exact copies are compared once. Cells too
large for one task are cut into blocks, and a task reports for each vector the
number of its links and one vector of its group, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_reports.llm.batches import DisjointSets, sorted_groups
from subscriber_reports.operators.graph import connected_components
from subscriber_reports.session import shared_dir

#: Vectors that centroids and codewords are fitted on at most.
SAMPLE_ROWS = 16_384
#: Vectors per inverted list aimed at, and vectors of 64 components that one task holds; of longer ones it holds fewer.
LIST_ROWS, BLOCK_ROWS = 512, 524_288


def k_means(x: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centroids of at most ``k`` clusters; one that loses all its points stays where it was."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]].astype(np.float64)
    for _ in range(rounds):
        nearest = np.concatenate([_squared(part, centres).argmin(axis=1) for part in np.array_split(x, -(-len(x) // 4096))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two small blocks."""
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ y.T + (y * y).sum(axis=1), 0)


def _unit(data: np.ndarray) -> np.ndarray:
    x = data.astype(np.float64)
    # A power of two changes no digit and keeps the squares of very large and very small components in range.
    x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_quantizer(sample: np.ndarray, lists: int, cells: int = 1, parts: int = 8, codewords: int = 256) -> dict:
    """Centroids of cells and of lists and, for each part of what a list's centroid leaves, its codewords."""
    x = _unit(sample)
    centres = k_means(x, lists)
    residual = x - centres[_squared(x, centres).argmin(axis=1)]
    cuts = np.linspace(0, x.shape[1], min(parts, x.shape[1]) + 1).astype(int).tolist()
    books = [k_means(residual[:, a:b], codewords, rounds=6) for a, b in zip(cuts, cuts[1:], strict=False)]
    return {"cells": k_means(x, cells), "centres": centres, "cuts": cuts, "books": books, "dtype": sample.dtype}


def _codes(residual: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Codeword numbers by part, and the length of what they leave out."""
    codes, left = np.empty((len(residual), len(model["books"])), np.uint8), np.zeros(len(residual))
    for k, book in enumerate(model["books"]):
        distances = _squared(residual[:, model["cuts"][k]:model["cuts"][k + 1]], book)
        codes[:, k] = distances.argmin(axis=1)
        left += distances.min(axis=1)
    return codes, np.sqrt(left)


def _within_reach(x: np.ndarray, centres: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, and for all centroids whether a partner can be nearest to it."""
    squared = _squared(x, centres)
    own = squared.argmin(axis=1)
    # A partner can lie beyond the border between both centroids only if that border is within the radius.
    to_border = squared - squared[np.arange(len(x)), own][:, None]
    # Centroids can coincide; which of them is nearest is then a matter of rounding.
    return own, to_border <= 2 * (radius + 1e-6) * np.sqrt(_squared(centres, centres))[own] + 1e-12


def _assign(shared: Broadcast, radius: float):
    """Task function: distinct vectors to one row for their cell, and one for each later cell with possible partners."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.num_rows
            data = batch.column(3).flatten().to_numpy().astype(shared.value["dtype"]).reshape(n, -1)
            own, near = _within_reach(_unit(data), shared.value["cells"], radius)
            guest, visited = np.nonzero(near & (np.arange(near.shape[1]) > own[:, None]))
            rows = np.concatenate((np.arange(n), guest))
            ids, groups, counts = (batch.column(k).to_numpy()[rows] for k in range(3))
            vectors = [v.tobytes() for v in data]
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups), pa.array(np.concatenate((own, visited)).astype(np.int32)),
                 pa.array(np.repeat([0, 1], [n, len(guest)]).astype(np.int32)), pa.array(ids), pa.array(counts),
                 pa.array([vectors[i] for i in rows], pa.binary())],
                names=["grp", "cell", "guest", "id", "copies", "vector"])

    return assign


def _join_linked(sets: DisjointSets, rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> None:
    """Put all that ``linked`` connects into one set, without going through its pairs one by one."""
    while True:
        open_rows = np.flatnonzero(linked.any(axis=1))
        if not len(open_rows):
            return
        rows, linked = rows[open_rows], linked[open_rows]
        for i, j in zip(rows.tolist(), columns[linked.argmax(axis=1)].tolist(), strict=True):
            sets.union(i, j)
        # What is left are links between sets that are still apart.
        leaders = [np.array([sets.find(i) for i in side.tolist()]) for side in (rows, columns)]
        linked = linked & (leaders[0][:, None] != leaders[1])


def _compare(shared: Broadcast, min_cosine: float, radius: float):
    """Task function: the vectors of each cell or pair of blocks, sorted by these, against each other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        centres, cuts = model["centres"], model["cuts"]
        for _, _, first, second, block, guest, ids, copies, vectors in sorted_groups(batches, 4):
            x = _unit(np.frombuffer(b"".join(vectors), model["dtype"]).reshape(len(ids), -1))
            chunks = np.array_split(np.arange(len(x)), -(-len(x) // 4096))
            own = np.concatenate([_squared(x[chunk], centres).argmin(axis=1) for chunk in chunks])
            # Guests look for partners among the cell's own vectors, not among each other.
            member = np.flatnonzero(guest == 0)
            if not len(member):
                continue
            member = member[np.argsort(own[member], kind="stable")]
            coded = [_codes(x[part] - centres[own[part]], model) for part in np.array_split(member, -(-len(member) // 4096))]
            codes, left = (np.concatenate(column) for column in zip(*coded, strict=True))
            starts = np.searchsorted(own[member], np.arange(len(centres) + 1))
            weights, n_links, sets = copies.astype(np.float64), np.zeros(len(x)), DisjointSets(len(x))
            for chunk in chunks:
                near_lists = _within_reach(x[chunk], centres, radius)[1]
                for number in np.flatnonzero((starts[1:] > starts[:-1]) & near_lists.any(axis=0)):
                    listed = slice(starts[number], starts[number + 1])
                    asking, size = chunk[near_lists[:, number]], starts[number + 1] - starts[number]
                    for query in np.array_split(asking, -(-len(asking) * size // 4_000_000)):
                        residual = x[query] - centres[number]
                        squared = np.zeros((len(query), size))
                        for k, book in enumerate(model["books"]):
                            squared += _squared(residual[:, cuts[k]:cuts[k + 1]], book)[:, codes[listed, k]]
                        near = squared <= (radius + left[listed] + 1e-6) ** 2
                        rows, columns = query[near.any(axis=1)], member[listed][near.any(axis=0)]
                        linked = (x[rows] @ x[columns].T >= min_cosine) & (rows[:, None] != columns)
                        if first[0] != second[0]:
                            linked &= block[rows][:, None] != block[columns]
                        if linked.any():
                            n_links[rows] += linked @ weights[columns]
                            n_links[columns] += (weights[rows] * guest[rows]) @ linked
                            _join_linked(sets, rows, columns, linked)
            found = np.flatnonzero(n_links)
            if len(found):
                partner = ids[[sets.find(i) for i in found.tolist()]]
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(n_links[found].astype(np.int64)),
                                                  pa.array(partner)], names=["id", "n", "partner"])

    return compare


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``<id_col>, n_links, component_id``: one row per row of ``vectors``.

    Vectors with equal labels are linked when their cosine is at least
    ``min_cosine``. ``n_links`` counts the other vectors linked directly,
    copies included; ``component_id`` is the smallest id that links lead to,
    the vector's own included. Vectors without a label, and those that are
    NULL, zero, or hold NULL or non-finite components, link with nothing;
    vectors of different lengths do not link with each other. Ids are
    integers, each of one vector; labels are compared as strings. Other
    columns are not read.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    # Only vectors stored in single precision are kept in it: rounding would move cosines across the threshold.
    single = isinstance(vectors.select(vector_col).schema[0].dataType.elementType, T.FloatType)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    distinct = (rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                .checkpoint())
    links = spark.createDataFrame([], "id long, n long, partner long")
    # Vectors of different models differ in length; each length has centroids and lists of its own.
    sizes = (distinct.groupBy(F.size("vector").alias("length"), "label").count()
             .groupBy("length").agg(F.sum("count"), F.max("count")).orderBy("length").collect())
    for length, n, largest in sizes:
        alike = distinct.where(F.size("vector") == length)
        sample = alike.orderBy(F.xxhash64("vector"), "first").limit(sample_rows).select("vector").toPandas()["vector"]
        held = max(2, BLOCK_ROWS * 64 // max(64, length))
        lists, cells = (max(1, min(wanted, len(sample) // 16)) for wanted in (n // LIST_ROWS, -(-2 * largest // held)))
        shared = spark.sparkContext.broadcast(fit_quantizer(np.stack(sample), lists, cells))
        links = links.unionByName(_links(alike, shared, min_cosine, largest, held))
    links = links.checkpoint()
    groups = connected_components(links.select(F.col("id").alias("src"), F.col("partner").alias("dst")))
    # Rows find their vector's result by 128 bits of hash, so that vectors are not shuffled again.
    digest = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    named = (distinct.select("label", *digest, "first", "copies")
             .join(links.groupBy(F.col("id").alias("first")).agg(F.sum("n").alias("n")), "first", "left")
             .join(groups.withColumnRenamed("node", "first"), "first", "left")
             .select("label", "h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    return (rows.select("id", F.when(usable, F.col("label")).alias("label"), *digest)
            .join(named, ["label", "h1", "h2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _links(distinct: DataFrame, shared: Broadcast, min_cosine: float, largest: int, held: int) -> DataFrame:
    """``id, n, partner``: links of each vector as counted by one task, which holds up to ``held`` vectors.

    ``largest`` is the number of vectors of the most frequent label.
    """
    radius = float(np.sqrt(max(2 - 2 * min_cosine, 0)))
    sent = (distinct.select("first", F.xxhash64("label").alias("grp"), "copies", "vector")
            .mapInArrow(_assign(shared, radius), "grp long, cell int, guest int, id long, copies long, vector binary"))
    blocks = F.lit(1)
    if 2 * largest > held:
        large = (sent.groupBy("grp", "cell").count().where(F.col("count") > held)
                 .select("grp", "cell", F.ceil(F.col("count") * 2 / held).cast("int").alias("blocks")))
        sent, blocks = sent.join(F.broadcast(large), ["grp", "cell"], "left"), F.coalesce("blocks", F.lit(1))
    # Each pair of blocks meets in one task.
    dealt = (sent.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))
    keys = ["grp", "cell", "first", "second"]
    return (dealt.select(*keys, "block", "guest", "id", "copies", "vector")
            .repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_compare(shared, min_cosine, radius), "id long, n long, partner long"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates in the ``embeddings`` table: cosine of 0.98 or more within a label; the smallest id is kept."""
    found = near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
