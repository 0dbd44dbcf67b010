"""The toxicity classifier on made-up texts in which invented insults mark the toxic ones."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.linalg import Vectors

from subscriber_reports.llm.toxicity import drop_toxic, features, fit_logistic, score_column, train
from tests.llm.rows import ODD, documents, text


def _labelled(spark, n=400):
    pick = random.Random(3)
    texts = []
    for i in range(n):
        words = text(i, 60).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(pick.randrange(60), pick.choice(["grumblak", "snorfid", "wezzpot"]) + pick.choice(["", "ling", "ens"]))
        texts.append(" ".join(words))
    docs = documents(spark, texts, score="clash", toxic="clash")
    return docs, docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic")


def test_held_out_accuracy(spark):
    docs, labels = _labelled(spark)
    model = train(docs, labels.where("doc_id < 300"))
    scored = docs.select("doc_id", score_column(docs.text, model).alias("score")).where("doc_id >= 300").collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)
    assert right >= 98


def test_filter_and_odd_rows(spark):
    docs, labels = _labelled(spark)
    odd = documents(spark, ODD, score="clash", toxic="clash").selectExpr("doc_id + 1000 as doc_id", "text", "score", "toxic")
    labels = labels.unionByName(labels.limit(5)).unionByName(
        spark.createDataFrame([(None, 1), (1, None), (99999, 1)], "doc_id long, toxic int"))
    kept = drop_toxic(docs.unionByName(odd), labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {1000 + i for i in range(len(ODD))} <= ids and len([i for i in ids if i < 1000 and i % 4 == 0]) <= 2
    assert drop_toxic(docs, labels.where("false")).count() == docs.count()
    assert drop_toxic(docs.where("false"), labels).count() == 0


def test_features_do_not_depend_on_blocks(monkeypatch):
    value = text(8, 500)
    whole = features(value)
    monkeypatch.setattr("subscriber_reports.llm.toxicity._BLOCK", 100)
    assert (features(value) == whole).all()


def test_rare_words_of_a_wide_vocabulary_count(spark):
    # Invented insults: 40 common ones, and 40 that few documents have.
    pick = random.Random(5)
    insults = ["".join(pick.choice("bcdfghjkqvwxyz") for _ in range(9)) for _ in range(80)]
    toxic = [f"{text(i, 10)} {insults[i % 40]} {insults[(i * 7 + 1) % 40]} {text(i + 1, 10)}" for i in range(240)]
    toxic += [f"{text(i, 10)} {insults[40 + i % 40]} {insults[40 + (i + 1 + i // 40) % 40]} {text(i + 1, 10)}" for i in range(160)]
    docs = documents(spark, [*toxic, *(text(i, 20) for i in range(1000, 2200))])
    model = train(docs, docs.selectExpr("doc_id", f"cast(doc_id < {len(toxic)} as int) as toxic"))
    fresh = documents(spark, [f"{text(i, 10)} {insults[40 + i % 40]} {insults[40 + (i + 7) % 40]} {text(i + 5, 10)}" for i in range(5000, 5040)])
    scores = [r.score for r in fresh.select(score_column(fresh.text, model).alias("score")).collect()]
    assert sum(s >= 0.5 for s in scores) >= 38


def test_logistic_regression_finds_the_optimum(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 3))
    y = (rng.random(500) < 1 / (1 + np.exp(-(x @ [2.0, -1.0, 0.0] + 0.5)))).astype(float)
    rows = [(float(label), Vectors.dense(row)) for label, row in zip(y, x, strict=True)]
    w, b = fit_logistic(spark.createDataFrame(rows, ["label", "features"]), penalty=1.0)
    gradient = x.T @ (1 / (1 + np.exp(-(x @ w + b))) - y) + w
    assert np.abs(gradient).max() < 1e-4
