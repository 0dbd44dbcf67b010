"""Codes and codebooks against plain Lloyd rounds that compare everything."""

from __future__ import annotations

import math

import numpy as np

from subscriber_reports.llm.vector_codes import compress_vectors, embedding_codes, nearest, reassign


def plain_codes(rows: list[list[float]], parts: int, entries: int, rounds: int):
    """Every part against every entry in every round, in integers."""
    whole = np.floor(256 * np.array(rows)).astype(int).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        distances = ((whole[:, :, None, :] - books[None]) ** 2).sum(-1)
        codes = distances.argmin(2)
        if last == rounds:
            return codes.tolist(), distances.min(2).tolist(), books
        for p in range(parts):
            for e in set(codes[:, p].tolist()):
                members = whole[codes[:, p] == e, p]
                books[p, e] = members.sum(0) // len(members)


def vectors(n: int, length: int, seed: int) -> list[list[float]]:
    """Made-up vectors on a coarse grid, so that many distances tie."""
    return (np.random.default_rng(seed).integers(-3, 4, (n, length)) / 8).tolist()


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_codes_match_plain_rounds(spark):
    short, long = vectors(300, 8, 1), vectors(90, 16, 2)
    rows = [(i, v, 0) for i, v in enumerate(short)] + [(1000 + i, v, None) for i, v in enumerate(long)]
    coded, books = compress_vectors(table(spark, rows).repartition(5), parts=4, entries=20, rounds=3)
    got = {r.id: (r.codes, r.distances) for r in coded.collect()}
    for first, group in ((0, short), (1000, long)):
        codes, distances, expected = plain_codes(group, 4, 20, 3)
        assert [got[first + i] for i in range(len(group))] == list(zip(codes, distances, strict=True))
        assert np.array_equal(np.array(books[len(group[0])]), expected)


def test_comparing_moved_entries_alone_gives_the_nearest():
    rng = np.random.default_rng(4)
    points, old = rng.integers(-4, 5, (500, 3)), rng.integers(-4, 5, (12, 3))
    codes, distances = nearest(points, old)
    moved = np.arange(12) % 3 == 0
    new = np.where(moved[:, None], rng.integers(-4, 5, (12, 3)), old)
    for got, expected in zip(reassign(points, new, moved, codes, distances), nearest(points, new), strict=True):
        assert got.tolist() == expected.tolist()


def test_unusable_vectors_are_left_out_and_odd_lengths_kept(spark):
    rows = [(1, None, 1), (2, [1.0, None], 1), (3, [math.nan, 1.0], 1), (4, [math.inf, 1.0], 1), (5, [], 1),
            (6, [0.5, 0.25, 1e30], None), (6, [0.5, 0.25, 1e30], None), (None, [0.1, 0.2, 0.3], 2)]
    coded, _ = compress_vectors(table(spark, rows), parts=2, keep=["label"])
    assert sorted((r.id or 0, r.row.label or 0, len(r.codes)) for r in coded.collect()) == [
        (0, 2, 2), (5, 1, 2), (6, 0, 2), (6, 0, 2)]
    empty, books = compress_vectors(table(spark, rows[:4]), parts=2)
    assert empty.count() == 0 and books == {}


def test_table_of_embeddings(spark, tmp_path):
    """Label errors add up over equal labels, rows without one together."""
    rows = [(i, v, (None, 1, 2)[i % 3]) for i, v in enumerate(vectors(200, 32, 5))]
    table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, distances, _ = plain_codes([v for _, v, _ in rows], 16, 64, 2)
    got = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    assert [got[i].code for i in range(200)] == ["".join(f"{c:02x}" for c in row) for row in codes]
    assert [got[i].error for i in range(200)] == [sum(row) for row in distances]
    assert [got[i].label_error for i in range(200)] == [sum(sum(row) for row in distances[i % 3::3]) for i in range(200)]
    assert len({r.codebooks_sha256 for r in got.values()}) == 1
