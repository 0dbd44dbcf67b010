"""Near-duplicate vectors against cosines of all pairs."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from subscriber_reports.llm import vector_dedup
from subscriber_reports.llm.vector_dedup import near_vectors


def _table(spark, n=260, dim=12):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(n, dim))
    for i in range(n // 3, n):
        # Two thirds are noisy copies, some of one hot vector.
        base[i] = base[0 if i % 2 else i % 9] + rng.normal(size=dim) * rng.choice([0, 0.02, 0.12, 0.2])
    rows = [(i, [float(np.float32(v)) for v in base[i]], i % 3 or None) for i in range(n)]
    rows += [(n, None, 1), (n + 1, [0.0] * dim, 1), (n + 2, [float("nan")] * dim, 1), (n + 3, [None] * dim, 1),
             (n + 4, [float("inf")] + [1.0] * (dim - 1), 1), (n + 5, [1.0], 1), (n + 6, [], 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), rows, n


def _expected(rows, n):
    x = np.array([r[1] for r in rows[:n]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] or -1 for r in rows[:n]])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label) & (label > 0)
    np.fill_diagonal(linked, False)
    leader = np.arange(n)
    for _ in range(n):
        leader = np.minimum(leader, np.where(linked, leader, n).min(axis=1))
    return {r[0]: (int(linked[i].sum()), int(leader[i])) if i < n else (0, r[0]) for i, r in enumerate(rows)}


def test_matches_all_pairs(spark, monkeypatch):
    vectors, rows, n = _table(spark)
    expected = _expected(rows, n)
    assert sum(k for k, _ in expected.values()) > 1000
    for list_rows, block_rows in ((512, 4096), (20, 4096), (20, 16)):
        monkeypatch.setattr(vector_dedup, "LIST_ROWS", list_rows)
        monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors).collect()}
        assert got == expected


def test_each_length_is_compared(spark):
    vectors, rows, n = _table(spark, 120)
    # The vectors of a second model: fewer, and shorter.
    short = [(1000 + r[0], r[1][:5], r[2]) for r in rows[:60]]
    expected = _expected(rows, n) | {1000 + i: (links, 1000 + first) for i, (links, first) in _expected(
        [(r[0] - 1000, *r[1:]) for r in short], 60).items()}
    both = vectors.unionByName(spark.createDataFrame(short, vectors.schema)).withColumn("n", vectors["label"])
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(both).collect()} == expected


def test_nothing_to_compare(spark):
    vectors, _, n = _table(spark)
    assert [r.n_links for r in near_vectors(vectors.where(f"vec_id >= {n}")).collect()] == [0] * 7
    assert near_vectors(vectors.where("false")).count() == 0


def test_groups_hold_together_through_larger_ids(spark):
    # Vectors on an arc, each linked to its neighbours only. Larger ids lie between smaller ones.
    order = [1, 7, 5, 3, 2, 8, 4, 6]
    rows = [(i, [float(np.cos(0.19 * k)), float(np.sin(0.19 * k))], 1) for k, i in enumerate(order)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        i: (1 if i in (1, 6) else 2, 1) for i in order}


def test_double_precision_is_kept(spark):
    # Partners of one vector whose cosines lie within 1e-8 of the threshold, on both sides.
    rng = np.random.default_rng(6)
    base, cosines = np.eye(8)[0], 0.98 + rng.normal(size=40) * 1e-8
    aside = rng.normal(size=(40, 8)) * (base == 0)
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    x = np.vstack([base, cosines[:, None] * base + np.sqrt(1 - cosines[:, None] ** 2) * aside])
    rows = [(i, v, 1) for i, v in enumerate(x.tolist())]
    # Their squares are out of range.
    far = [(100, [1e200, 0.0], 1), (101, [2e200, 0.0], 1), (102, [1e-200, 0.0], 1)]
    found = near_vectors(spark.createDataFrame(rows + far, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == _expected(rows, len(rows)) | {
        i: (2, 100) for i in (100, 101, 102)}


def test_vectors_of_one_task_are_sent_once():
    x = np.random.default_rng(2).normal(size=(600, 8)).astype("<f4")
    shared = SimpleNamespace(value=vector_dedup.fit_quantizer(x, 30))
    ids = pa.array(range(len(x)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, pa.array([1] * len(x)), pa.array([1] * len(x)), pa.array(x.tolist(), pa.list_(pa.float32()))],
                                       names=["first", "grp", "copies", "vector"])
    assert sum(b.num_rows for b in vector_dedup._assign(shared, 0.2)([batch])) == len(x)
