"""Small made-up tables that the tests of this folder share."""

from __future__ import annotations

import random

WORDS = "river stone cloud lamp garden wolf paper silver night road winter bread glass harbour field song".split()


def text(seed: int, n: int) -> str:
    """Made-up prose of n words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "er"]) for _ in range(n))


def documents(spark, texts, **columns):
    """A documents table with ids from 0; further columns hold one value for all rows."""
    names = ["doc_id", "text", *columns]
    rows = [(i, t, *columns.values()) for i, t in enumerate(texts)]
    kinds = ", ".join(f"{name} {'long' if name == 'doc_id' else 'string'}" for name in names)
    return spark.createDataFrame(rows, kinds)


#: Texts at the edges: NULL, empty, blank, one word, non-ASCII, copies, and one long text.
ODD = [None, "", " \n\t", "one", "É é ß 一二 🙂", text(1, 40), text(1, 40), text(2, 6000)]
