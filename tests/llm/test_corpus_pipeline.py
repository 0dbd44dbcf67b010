"""The whole preparation of a small made-up corpus: what has to go goes, and clean documents stay."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import text

#: Invented insults, which mark the toxic documents.
INSULTS = ["grumblak", "snorfid", "wezzpot"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with the tables, the texts, and the ids that should come through."""
    pick, folder = random.Random(7), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: text(i, 80) for i in range(600)}
    toxic = {i for i in texts if i % 5 == 1}
    for i in toxic:
        words = texts[i].split()
        for _ in range(4):
            words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
        texts[i] = " ".join(words)
    item = text(9_001, 25)
    leaked = {10, 250, 480}
    for i in leaked:
        texts[i] = f"{text(i, 40)} {item.upper()} {text(i + 1, 40)}"
    # Copies of document 20 come in another case; the smallest id stays.
    copies = {22, 304, 598}
    for i in copies:
        texts[i] = texts[20].upper()
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumn("score", F.lit("clash")).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, set(texts) - toxic - leaked - copies


def test_pipeline(spark, corpus):
    folder, texts, expected = corpus
    found = corpus_pipeline.run(spark, folder).collect()
    # One source is to fill 150% of its size, so every document comes once or more often.
    assert {r.doc_id for r in found} == expected
    assert len(expected) < len(found) < 2 * len(expected)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in found[:50]:
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_stages_keep_the_columns_of_documents(spark, corpus):
    folder, _, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.where("false"), folder).count() == 0
