"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of the document's word shingles. Documents whose
fingerprints differ in few bits are linked, and linked documents form a
component.

The search for close fingerprints runs over distinct fingerprints only, so
exact copies cost one row however many there are. Fingerprints are dealt
into shards: the 64 bits are cut into ``max_distance + 2`` blocks, and two
fingerprints within the distance agree on two blocks at least, so they meet
in the shard of those two blocks' values. Each shard's fingerprints are held
in BK-trees (a child hangs on the edge numbered with its Hamming distance to
the parent), and a search follows only the edges within the radius. A shard
too large for one tree becomes several trees of bounded size, and every tree
is sent to every part of that shard's fingerprints. A shard reports its
groups as links to one member, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from subscriber_reports.llm.batches import DisjointSets, sorted_groups
from subscriber_reports.operators.graph import connected_components
from subscriber_reports.operators.joins import spread_lookup
from subscriber_reports.session import shared_dir

#: Upper-case ASCII becomes lower case. Words end at space, tab and the line breaks 0x0A-0x0D,
#: which are the characters at which ``bytes.split`` cuts.
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Shingles hashed at a time, which bounds memory for very long texts.
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    n = max(len(words) - shingle_words + 1, min(len(words), 1))
    if n == 0:
        return 0
    votes = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, _BLOCK):
        part = words[start:min(start + _BLOCK, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)), strict=False)) \
            if len(part) >= shingle_words else [b" ".join(part)]
        hashes = np.fromiter((digest(s, 42) for s in shingles), dtype=np.uint64)
        votes += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def simhash_column(text, shingle_words: int = 3):
    """``simhash`` of a text column, in Arrow batches."""

    @F.pandas_udf(LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


class BKTree:
    """Fingerprints by Hamming distance: ``edges[node][d]`` is the child at distance d."""

    def __init__(self):
        self.values: list[int] = []
        self.edges: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        self.values.append(value)
        self.edges.append({})
        while node != new:
            node = self.edges[node].setdefault((self.values[node] ^ value).bit_count(), new)

    def within(self, value: int, radius: int) -> list[int]:
        """Positions, in order of insertion, of the values at most ``radius`` bits away."""
        found, todo = [], [0] if self.values else []
        while todo:
            node = todo.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            todo += [child for d, child in self.edges[node].items() if abs(d - distance) <= radius]
        return found


def _link_shards(radius: int):
    """Task function: rows (shard, tree, query part, fingerprint, part) sorted by the first three."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, trees, queries, fingerprints, parts in sorted_groups(batches, 3):
            values = [v & 0xFFFFFFFFFFFFFFFF for v in fingerprints.tolist()]
            sets, tree, members = DisjointSets(len(values)), BKTree(), []
            same = trees[0] == queries[0]
            asking = range(len(values)) if same else np.flatnonzero(parts == queries[0]).tolist()
            if not same:
                members = np.flatnonzero(parts == trees[0]).tolist()
                for i in members:
                    tree.add(values[i])
            for i in asking:
                for found in tree.within(values[i], radius):
                    sets.union(i, members[found])
                if same:
                    tree.add(values[i])
                    members.append(i)
            nodes, leaders = sets.links()
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fingerprints[nodes], pa.int64()), pa.array(fingerprints[leaders], pa.int64())],
                    names=["src", "dst"])

    return link


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2, tree_size: int = 4096) -> DataFrame:
    """``src, dst``: links that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one column of distinct 64-bit integers. Every pair
    within the distance is connected by a path of links; not every such pair
    is itself a row.
    """
    if not 0 <= max_distance <= 14:
        raise ValueError("max_distance must be between 0 and 14 bits")
    cuts = [round(k * 64 / (max_distance + 2)) for k in range(max_distance + 3)]
    blocks = [((1 << (high - low)) - 1) << low for low, high in zip(cuts, cuts[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    name = fingerprints.columns[0]
    dealt = (fingerprints.select(F.col(name).alias("fingerprint"))
             .withColumn("at", F.explode(F.array(*[
                 F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                 for i, m in enumerate(masks)])))
             .select("fingerprint", F.xxhash64("at.pair", "at.bits").alias("shard")))
    large = (dealt.groupBy("shard").count().where(F.col("count") > tree_size)
             .select("shard", F.ceil(F.col("count") / tree_size).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    sent = (dealt.join(large, "shard", "left").fillna(1, ["parts"])
            .withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("shard", F.least("part", "other").alias("tree"), F.greatest("part", "other").alias("query"),
                    "fingerprint", "part"))
    keys = ["shard", "tree", "query"]
    return (sent.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_link_shards(max_distance), "src long, dst long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """``<id_col>, fingerprint, component_id``: one row per row of ``docs``.

    ``fingerprint`` is a signed 64-bit integer. ``component_id`` is the
    smallest id among all documents that can be reached over links, the
    document itself included. A NULL text counts as an empty one; texts
    without words share the fingerprint 0 and are linked like any others.
    Rows without an id are linked too but never name a component, unless no
    member has an id. Repeated rows give repeated results. Other columns of
    ``docs`` are not read.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"),
                         simhash_column(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    links = fingerprint_links(firsts.select("fingerprint"), max_distance).distinct().checkpoint()
    groups = connected_components(links)
    linked = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first").alias("group_first"))
    named = (linked.join(smallest, "component").select("fingerprint", "group_first"))
    # Only documents that are not alone need a lookup; many of them can share one fingerprint.
    components = (firsts.join(named, "fingerprint", "left").where("copies > 1 or group_first is not null")
                  .select("fingerprint", F.coalesce("group_first", "first").alias("component_id")))
    return spread_lookup(prints, components, "fingerprint", "id").select(
        F.col("id").alias(id_col), "fingerprint", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id.

    Columns stay as they are. Of rows that repeat the kept id one remains.
    Rows without an id cannot be told apart, so all of them stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    kept = found.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("id")).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), row).join(kept, "id", "left_semi")
    first = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return (rows.withColumn("n", first).where("n = 1").select("row.*")
            .unionByName(docs.where(F.col(id_col).isNull())))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 3-word shingles, at most 2 differing bits.

    Returns ``doc_id``, the fingerprint as 16 hexadecimal digits and the
    smallest doc_id of the document's group as ``component_id``.
    """
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
