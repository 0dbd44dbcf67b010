"""SimHash near-duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from subscriber_reports.llm.simhash import BKTree, drop_near_duplicates, fingerprint_links, near_duplicates
from tests.llm.rows import ODD, documents, text


def _fingerprint(value):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(values, radius):
    leader = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius:
                    leader[i] = leader[j] = min(leader[i], leader[j])
    return leader


def test_matches_brute_force(spark):
    long = text(9, 900)
    texts = [*ODD, long, long + " end", long.replace("wolf", "fox", 1), text(3, 2), text(3, 2).upper()]
    docs = documents(spark, texts, fingerprint="clash", component_id="clash", id="clash")
    got = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in near_duplicates(docs).collect()}
    prints = [_fingerprint(t) for t in texts]
    assert got == {i: pair for i, pair in enumerate(zip(prints, _components(prints, 2), strict=True))}


def test_links_connect_all_close_fingerprints(spark):
    # A made-up cloud of fingerprints around one value, dense enough to be cut into several trees.
    pick = random.Random(5)
    centre = pick.getrandbits(64)
    values = sorted({centre ^ sum(1 << pick.randrange(64) for _ in range(pick.randrange(4))) & (2**64 - 1)
                     for _ in range(150)} | {pick.getrandbits(64) for _ in range(50)})
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "f long"), 2, tree_size=20).collect()
    leader = list(range(len(values)))
    for _ in values:
        for link in links:
            i, j = signed.index(link.src), signed.index(link.dst)
            leader[i] = leader[j] = min(leader[i], leader[j])
    assert all((link.src ^ link.dst) != 0 for link in links)
    assert leader == _components(values, 2)


def test_tree_finds_what_a_scan_finds():
    pick = random.Random(7)
    values = [pick.getrandbits(10) for _ in range(200)]
    tree = BKTree()
    assert tree.within(3, 2) == []
    for value in values:
        tree.add(value)
    for wanted in range(0, 1024, 50):
        assert sorted(tree.within(wanted, 2)) == [i for i, v in enumerate(values) if (v ^ wanted).bit_count() <= 2]


def test_keeps_one_document_of_a_group(spark):
    docs = documents(spark, [text(1, 50), text(1, 50), text(2, 50), None], row="clash", kept="clash")
    kept = drop_near_duplicates(docs.unionByName(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert drop_near_duplicates(nameless).count() == 4
    assert drop_near_duplicates(docs.where("false")).count() == 0
