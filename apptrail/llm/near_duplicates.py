"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

A text is the set of its five-word shingles. Two permutations of a ring of slots sign it: the first
places each shingle on the ring, and reading the second from that place on gives one value for every
signature coordinate, so coordinate k uses the second permutation shifted by k. Documents that agree
in a band of coordinates are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage
from apptrail.functions.matching import split_join
from apptrail.llm.common import SPACED_WORDS, gram_hashes, mix, once, text_key, with_maybe, word_hashes
from apptrail.sources.tables import read_table

SHINGLE_WORDS = 5
# A pair at similarity 0.85 misses all bands with a probability of 4e-7.
BANDS, ROWS = 25, 5
RING = 1 << 20
SIMILARITY_PERCENT = 85


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text, SPACED_WORDS)
    if not len(words):
        return words
    return np.unique(gram_hashes(words, min(SHINGLE_WORDS, len(words))))


class Signer:
    """Band hashes of a shingle set. The second permutation is stored with its start repeated at the
    end, so the values for all coordinates are one stretch of it."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.place = np.uint64(int(rng.integers(1, RING, dtype=np.int64)) | 1)
        ring = rng.permutation(RING).astype(np.uint32)
        self.bands, self.rows = bands, rows
        width = bands * rows
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[:width]]), width)

    def bands_of(self, hashes: np.ndarray, step: int = 4096) -> np.ndarray:
        # An odd factor modulo the ring size permutes the slots.
        slots = ((hashes >> np.uint64(20)) * self.place % np.uint64(RING)).astype(np.int64)
        lowest = reduce(np.minimum, (self.shifted[slots[i : i + step]].min(axis=0) for i in range(0, len(slots), step)))
        rows = lowest.astype(np.uint64).reshape(self.bands, self.rows)
        h = np.arange(self.bands, dtype=np.uint64)
        for k in range(self.rows):
            h = mix(h * np.uint64(RING) * np.uint64(8) + rows[:, k])
        return h.view(np.int64)


def sign_documents(docs: DataFrame) -> DataFrame:
    """One slim row per document: id, text key, set size, the set's digest and its band hashes."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signer = Signer()
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": [len(s) for s in sets],
                "node": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bands": [signer.bands_of(s) if len(s) else None for s in sets]})

    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    return keyed.mapInPandas(sign, f"doc_id {kind}, text_key bigint, n_shingles bigint, node binary, bands array<bigint>")


def connect(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach, as ``node``, ``root``.

    Each pass takes the smallest root among the neighbours, hands it on to the node's old root, and then
    takes that root's own root. Whole groups move together that way, so long chains close in a logarithmic
    number of passes.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    roots = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        seen = roots.join(near, roots["node"] == near["a"]).select("node", "root", F.least("near", "root").alias("next"))
        told = seen.select(F.explode(F.array(
            F.struct("node", "root", "next"), F.struct(F.col("root").alias("node"), F.lit(None).cast("binary").alias("root"), "next"))).alias("t"))
        hop = cut_lineage(told.select("t.*").groupBy("node").agg(F.max("root").alias("root"), F.min("next").alias("next")))
        far = hop.select(F.col("node").alias("next"), F.col("next").alias("far"))
        moved = cut_lineage(split_join(hop, far, "next", "node").select("node", F.least("next", "far").alias("new"), "root"))
        roots = moved.select("node", F.col("new").alias("root"))
        if moved.filter(F.col("new") != F.col("root")).isEmpty():
            return roots


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle set of each wanted node, read from one document that has it."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "shingles": [shingles(t).view(np.int64) for t in batch["text"]]})

    wanted = wanted.select("node", F.struct("doc_id", "text_key").alias("row"))
    keyed = docs.select(F.struct("doc_id", text_key(F.col("text")).alias("text_key")).alias("row"), "text")
    texts = with_maybe(keyed, wanted, "row").filter("maybe").join(wanted, "row").dropDuplicates(["row"]).select("node", "text")
    return cut_lineage(texts.mapInPandas(collect, "node binary, shingles array<bigint>"))


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The stored ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    sets = with_maybe(sets, pairs.select(F.explode(F.array("a", "b")).alias("node")), "node").filter("maybe")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    compared = pairs.join(right, "b").join(left, "a").select("a", "b", F.size("of_a").alias("na"), F.size("of_b").alias("nb"), once(shared).alias("both"))
    return compared.filter(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b")


def rare_shingles(sets: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Buckets of ``nodes`` by their rarest shingles: ``band`` (the shingle), ``node``, ``at`` (its rank).

    Two sets of the required similarity share one of their rarest shingles if each lists as many as it
    may lack in the other, plus one. Sets that merely resemble each other differ in just those, so they
    do not meet.
    """
    pairs = cut_lineage(sets.join(nodes, "node").select("node", F.explode("shingles").alias("band")))
    counted = pairs.join(pairs.groupBy("band").agg(F.count("*").alias("n")), "band")
    ordered = counted.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "band"))).alias("all"))
    size = F.size("all")
    listed = F.slice("all", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    return ordered.select("node", F.posexplode(listed).alias("at", "s")).filter("s.n > 1").select("s.band", "node", (F.col("at") + 1).alias("at"))


def enough(left: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether ``left`` common shingles can make sets of these sizes similar."""
    return (100 + percent) * left >= percent * (size + other)


def meet_pivots(members: DataFrame, slots: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """One round over buckets: the pairs (``a``, ``b``) to compare, and the members that were no pivots.

    Each bucket has up to ``slots`` pivots, which meet all its other members whatever their rank.
    """
    slot = F.pmod(F.xxhash64("rank.node"), F.lit(slots))
    pivots = cut_lineage(members.groupBy("band", slot.alias("slot")).agg(F.max(F.struct("rank", "size", "at", "root")).alias("p")).select("band", "p"))
    m = members.select("band", F.struct("rank", "size", "at", "root").alias("m"))
    common = F.least(F.col("p.size") - F.col("p.at"), F.col("m.size") - F.col("m.at")) + 1
    worth = (F.col("p.root") != F.col("m.root")) & enough(common, F.col("p.size"), F.col("m.size"), percent)
    # Two pivots meet twice; ordered by rank, both meetings are the same pair.
    high, low = F.greatest("p.rank", "m.rank"), F.least("p.rank", "m.rank")
    pairs = pivots.join(m, "band").filter(worth).select(high["node"].alias("a"), low["node"].alias("b")).distinct()
    return pairs, members.join(pivots.select("band", F.col("p.rank").alias("rank")), ["band", "rank"], "left_anti")


def link_nodes(docs: DataFrame, signed: DataFrame, percent: int) -> DataFrame | None:
    """Components of the distinct shingle sets, or ``None`` if no two share a band.

    A bucket may hold very many sets, so its members are not paired with each other. One pivot, the set
    that shares most bands, is compared with all other members, which connects most groups. Members of
    buckets that are still in several components meet again in buckets of rare shingles, and rounds go on
    with more pivots until every two members were compared, are connected, or cannot be similar.
    """
    nodes = signed.filter("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("rep"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = cut_lineage(members.join(shared, "band"))
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    wanted = cut_lineage(weights.join(nodes, "node").select("node", "rep.*", "weight", "size"))
    if wanted.isEmpty():
        return None
    sets = shingle_sets(docs, wanted.select("node", "doc_id", "text_key"))
    ranks = wanted.select("node", "size", F.struct("weight", "node").alias("rank"))

    def unresolved(rest: DataFrame, roots: DataFrame) -> DataFrame:
        """Bucket members, with their roots, where some of the bucket's components may still be linked."""
        rest = rest.join(roots, F.col("rank.node") == roots["node"], "left").drop("node").withColumn("root", F.coalesce("root", "rank.node"))
        several = rest.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("size").alias("least"))
        rest = rest.join(several.filter("low != high").select("band", "least"), "band")
        return cut_lineage(rest.filter(enough(F.col("size") - F.col("at") + 1, F.col("size"), F.col("least"), percent)).drop("least"))

    open_ = members.join(ranks, "node").select("band", "rank", "size", F.lit(1).alias("at"), F.col("node").alias("root"))
    edges, roots, slots, rare = [], None, 1, False
    while True:
        pairs, others = meet_pivots(open_, slots, percent)
        links = cut_lineage(verified_links(cut_lineage(pairs), sets, percent))
        if roots is None or not links.isEmpty():
            edges.append(links)
            roots = connect(reduce(DataFrame.union, edges))
        rest = others.drop("root")
        if rare:
            open_, slots = unresolved(rest, roots), slots * 8
        else:
            # All members of an open bucket meet again, its pivot included.
            left = unresolved(rest, roots).select("band").distinct()
            again = open_.join(left, "band", "left_semi").select("rank.node").distinct()
            open_, rare = unresolved(rare_shingles(sets, again, percent).join(ranks, "node").drop("node"), roots), True
        if open_.isEmpty():
            return roots


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``;
    ``component_id`` is the smallest id that links can reach, and ``kept`` marks the document that has it. Equal sets
    are collapsed first, so a large group of copies costs as much as one document. Null, empty and
    blank texts have no shingles and stay alone. Rows that repeat an id count by their texts; a row without an id
    takes part in links but names a component only if no linked row has an id (then null).
    """
    signed = cut_lineage(sign_documents(docs))
    roots = link_nodes(docs, signed, percent)
    rows = signed.drop("bands")
    if roots is not None:
        rows = rows.join(roots, "node", "left")
    else:
        rows = rows.withColumn("root", F.lit(None).cast("binary"))
    rows = rows.withColumn("root", F.coalesce("root", "node"))
    ids = rows.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component"))
    named = rows.join(ids, "root", "left")
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return named.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"), "root")


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with its columns unchanged.

    The one with the smallest id stays (a missing id counts as largest). Documents without words stay,
    once for each id.
    """
    found = cut_lineage(near_duplicates(docs, percent))
    pick = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("pick")
    chosen = found.filter("root is not null").groupBy("root").agg(pick).select("pick.doc_id", "pick.text_key")
    chosen = chosen.union(found.filter("root is null").select("doc_id", "text_key").distinct())
    chosen = chosen.select(F.struct("doc_id", "text_key").alias("row"), F.lit(True).alias("chosen"))
    rows = found.groupBy(F.struct("doc_id", "text_key").alias("row")).agg(F.count("*").alias("n"))
    decided = cut_lineage(rows.join(chosen, "row", "left"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.struct("doc_id", text_key(F.col("text")).alias("text_key")).alias("row"))
    # Only rows that may have to go, or that are repeated, are moved; all others stay where they are.
    marked = with_maybe(keyed, decided.filter("chosen is null or n > 1"), "row")
    checked = marked.filter("maybe").join(decided.filter("chosen"), "row", "left_semi").dropDuplicates(["row"])
    return marked.filter("not maybe").select("doc.*").union(checked.select("doc.*"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.85."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates(docs).drop("text_key", "root")
