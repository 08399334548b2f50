"""Removing long passages that occur more than once in a corpus, by a distributed suffix sort.

A passage counts as repeated from 400 bytes on. Sorting every suffix of a large corpus would move many
times its size, so each 400-byte window is represented by one suffix: the one that starts at the
window's smallest 100-byte hash. Equal windows choose equal suffixes, and a suffix whose first 100
bytes are unique needs no sorting. The rest are sorted where they lie, cut into key ranges, and sent
as front-coded runs: each suffix carries only the bytes by which it differs from the one before. A
loser tree merges the runs of a range and starts every comparison after the prefix already known to be
shared. Suffixes that begin alike then stand together, and their windows are compared. Where very many
begin alike, one of each set of equal surroundings stays, and if that leaves too many, each suffix is cut into
several that stand for fewer windows and have a longer beginning in common.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage
from apptrail.llm.common import POWERS, mix, small_side, text_key, with_maybe
from apptrail.sources.tables import read_table

WINDOW = 400
HEAD = 100
LAST = np.uint64(0xFFFFFFFF)
# Up to so many suffixes that begin alike are compared in one task, at about 10 KB each.
MOST_ALIKE = 2000
# The windows that one suffix stands for, at most, each time a larger group is cut by longer beginnings.
STEPS = (128, 32, 8, 1)

Suffix = tuple[bytes, bytes, int, int]  # text from the anchor on, text before it, text key, first window


def byte_sums(raw: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the hash of any stretch follows."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * POWERS.upto(len(raw) + 1)[0][:-1], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts, ends) -> np.ndarray:
    """The hash of each stretch of bytes between ``starts`` and ``ends`` (indexes or slices)."""
    return mix((sums[ends] - sums[starts]) * POWERS.upto(len(sums))[1][starts])


def rolling_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of every stretch of ``length`` bytes."""
    return stretch_hashes(sums, slice(0, len(sums) - length), slice(length, None))


def anchors(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """The suffixes that represent the windows of a text: hash of the head, hash of all bytes of the
    windows, start, first and last window.

    Among equal smallest hashes the last one counts, which depends on the window's content alone.
    """
    sums = byte_sums(raw)
    heads = rolling_hashes(sums, HEAD)
    low = (heads & ~LAST) | (LAST - np.arange(len(heads), dtype=np.uint64))
    width, span = WINDOW - HEAD + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    starts = (LAST - (low & LAST)).astype(np.int64)
    first = np.flatnonzero(np.diff(starts, prepend=-1))
    last = np.append(first[1:], len(starts)) - 1
    return heads[starts[first]].view(np.int64), stretch_hashes(sums, first, last + WINDOW).view(np.int64), starts[first], first, last


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    step = 16
    while a[known : known + step] == b[known : known + step]:
        known += step
        step *= 2
    while step > 1:
        step //= 2
        if a[known : known + step] == b[known : known + step]:
            known += step
    return known


class LoserTree:
    """Merges sorted front-coded runs; yields each suffix with its prefix shared with the one before.

    Every waiting suffix remembers how long a prefix it shares with the last winner it lost to. Of two
    that meet, the one with the longer such prefix is smaller, and no byte is read; only equal lengths
    need a comparison, and it starts after that prefix.
    """

    def __init__(self, runs: list[Iterator[tuple[int, Suffix]]]):
        self.runs, self.size = runs, 1 << max(0, len(runs) - 1).bit_length()
        self.heads: list[Suffix | None] = [None] * self.size
        self.known = [0] * self.size
        for i, run in enumerate(runs):
            self.known[i], self.heads[i] = next(run, (0, None))
            self.known[i] = 0
        self.losers = [0] * self.size
        players = list(range(self.size))
        level = self.size
        while level > 1:
            level //= 2
            nodes = [self.play(players[2 * i], players[2 * i + 1]) for i in range(level)]
            for i, (winner, loser) in enumerate(nodes):
                players[i], self.losers[level + i] = winner, loser
        self.winner = players[0]

    def play(self, i: int, j: int) -> tuple[int, int]:
        a, b = self.heads[i], self.heads[j]
        if a is None or b is None:
            return (j, i) if a is None else (i, j)
        if self.known[i] != self.known[j]:
            return (i, j) if self.known[i] > self.known[j] else (j, i)
        shared = shared_prefix(a[0], b[0], self.known[i])
        winner, loser = (i, j) if a[0][shared:] <= b[0][shared:] else (j, i)
        self.known[loser] = shared
        return winner, loser

    def __iter__(self) -> Iterator[tuple[int, Suffix]]:
        while self.heads[self.winner] is not None:
            i = self.winner
            yield self.known[i], self.heads[i]
            self.known[i], self.heads[i] = next(self.runs[i], (0, None))
            node = (self.size + i) // 2
            while node:
                i, self.losers[node] = self.play(i, self.losers[node])
                node //= 2
            self.winner = i


def front_code(suffixes: list[Suffix]) -> dict:
    """A sorted run as columns; each suffix keeps only what follows the prefix shared with the last."""
    shared, tails, last = [], [], b""
    for suffix in suffixes:
        shared.append(shared_prefix(last, suffix[0]))
        tails.append(suffix[0][shared[-1] :])
        last = suffix[0]
    return {"shared": shared, "tails": tails, "before": [s[1] for s in suffixes], "keys": [s[2] for s in suffixes], "firsts": [s[3] for s in suffixes]}


def decode(run) -> Iterator[tuple[int, Suffix]]:
    last = b""
    for shared, tail, before, key, first in zip(run.shared, run.tails, run.before, run.keys, run.firsts):
        last = last[:shared] + tail
        yield int(shared), (last, before, int(key), int(first))


def repeated_windows(group: list[Suffix]) -> Iterator[tuple[int, int, int]]:
    """Text key, start and end of the stretches covered by windows that occur twice in the group."""
    if len(group) < 2:
        return
    hashes = [rolling_hashes(byte_sums(np.frombuffer(s[1] + s[0], np.uint8)), WINDOW) for s in group]
    _, which, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    again, at = counts[which] > 1, 0
    for (_, _, key, first), own in zip(group, hashes):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], again[at : at + len(own)].astype(np.int8), [0]])))
        at += len(own)
        for start, end in edges.reshape(-1, 2).tolist():
            yield key, first + start, first + end - 1 + WINDOW


RUN = "need int, part int, shared array<int>, tails array<binary>, before array<binary>, keys array<bigint>, firsts array<bigint>, ends array<bigint>"


def sorted_runs(texts: DataFrame, splitters: list[bytes], parts: int) -> DataFrame:
    """Front-coded runs of the marked suffixes of ``texts`` (``key``, ``text``, ``marks``), by key range.

    Suffixes that need a longer common beginning than ``HEAD`` are dealt by its hash, as many of them share the
    range of their first bytes. Suffixes with the same surroundings in one run are repeats of each other: the run
    reports their stretches at once, as part -1, and sends one of them on. However often a passage occurs, a
    range therefore receives it once from each run.
    """
    def part_of(after: bytes, need: int) -> int:
        return bisect_right(splitters, after[:HEAD]) if need == HEAD else crc32(after[:need]) % parts

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[tuple[int, int], Suffix]] = []
            for key, text, marks in zip(batch["key"], batch["text"], batch["marks"]):
                raw = as_bytes(text)
                for m in marks:
                    after = raw[m["start"] : m["last"] + WINDOW]
                    found.append(((m["need"], part_of(after, m["need"])), (after, raw[m["first"] : m["start"]], key, m["first"])))
            found.sort()
            sent, repeats = [], []
            for (_, (after, before)), same in groupby(found, key=lambda s: (s[0], s[1][:2])):
                same = list(same)
                sent.append(same[0])
                if len(same) > 1:
                    repeats += [(s[2], s[3], s[3] + len(before) + len(after)) for _, s in same]
            rows = [{"need": need, "part": part, **front_code([s for _, s in run]), "ends": []}
                    for (need, part), run in groupby(sent, key=lambda x: x[0])]
            if repeats:
                keys, firsts, ends = map(list, zip(*repeats))
                rows.append({"need": HEAD, "part": -1, "shared": [], "tails": [], "before": [], "keys": keys, "firsts": firsts, "ends": ends})
            yield pd.DataFrame(rows, columns=["need", "part", "shared", "tails", "before", "keys", "firsts", "ends"])

    return texts.mapInPandas(build, RUN)


def merge_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """The repeated stretches among the suffixes of one key range."""
    found, group, need = [], [], int(runs["need"].iloc[0])
    for shared, suffix in LoserTree([decode(r) for r in runs.itertuples()]):
        if shared < need and group:
            found += repeated_windows(group)
            group = []
        group.append(suffix)
    found += repeated_windows(group)
    return pd.DataFrame(found, columns=["key", "start", "end"])


MARK = "key bigint, head bigint, whole bigint, anchor bigint, start bigint, first bigint, last bigint, need int"
MARK_COLUMNS = [c.split()[0] for c in MARK.split(", ")]


def by_crowd(marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored ``marks`` whose head occurs again: those few enough to compare in one task, and the others."""
    counts = cut_lineage(marks.groupBy("head").agg(F.count("*").alias("n")).filter("n > 1"))
    few, many = counts.filter(F.col("n") <= MOST_ALIKE).select("head"), counts.filter(F.col("n") > MOST_ALIKE).select("head")
    ready = with_maybe(marks, few, "head").filter("maybe").join(few, "head")
    return ready.select(MARK_COLUMNS), marks.join(small_side(many), "head").select(MARK_COLUMNS)


def with_longer_heads(keyed: DataFrame, marks: DataFrame, step: int) -> DataFrame:
    """``marks`` cut into suffixes that stand for up to ``step`` windows.

    Windows are cut by their distance from the anchor, which equal windows share, so they stay together.
    The fewer windows a suffix stands for, the longer is the stretch that lies in all of them: its new head.
    """
    need = WINDOW + 1 - step

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, marks in zip(batch["key"], batch["text"], batch["marks"]):
                rows = []
                for m in marks:
                    nearest, farthest = m["anchor"] - m["last"], m["anchor"] - m["first"]
                    for distance in range(nearest // step * step, farthest + 1, step):
                        start = m["anchor"] - distance
                        rows.append((m["anchor"], start, max(m["first"], start - step + 1), min(m["last"], start)))
                anchor, start, first, last = np.array(rows, np.int64).T
                sums = byte_sums(np.frombuffer(as_bytes(text), np.uint8))
                yield pd.DataFrame({
                    "key": key, "head": stretch_hashes(sums, start, start + need).view(np.int64),
                    "whole": stretch_hashes(sums, first, last + WINDOW).view(np.int64),
                    "anchor": anchor, "start": start, "first": first, "last": last, "need": need})

    wanted = cut_lineage(marks.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("marks")))
    return with_maybe(keyed, wanted, "key").filter("maybe").join(wanted, "key").select("key", "text", "marks").mapInPandas(cut, MARK)


def comparable_marks(keyed: DataFrame, marks: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The marks to compare, in groups of bounded size, and the stretches found to be repeated on the way.

    Of suffixes with equal surroundings in a crowded group, all windows are repeated: one goes on, to be
    compared with the others. A suffix for a single window has no other surroundings than its head, so the
    last cut leaves no crowded group.
    """
    ready, crowded = by_crowd(marks)
    chosen, repeats, steps = [ready], [], iter(STEPS)
    crowded = cut_lineage(crowded)
    while not crowded.isEmpty():
        again = cut_lineage(crowded.groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct(MARK_COLUMNS)).alias("one")).filter("n > 1"))
        placed = crowded.join(small_side(again.select("whole", "n")), "whole", "left")
        repeats.append(placed.filter("n is not null").select("key", F.col("first").alias("start"), (F.col("last") + WINDOW).alias("end")))
        ready, crowded = by_crowd(cut_lineage(placed.filter("n is null").select(MARK_COLUMNS).union(again.select("one.*"))))
        chosen.append(ready)
        crowded = cut_lineage(crowded)
        if not crowded.isEmpty():
            crowded = cut_lineage(with_longer_heads(keyed, crowded, next(steps)))
    return reduce(DataFrame.union, chosen), repeats


def without_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every distinct text long enough for a window once, as ``key`` and ``text``, and the repeats that
    this settles: a text with copies is repeated from end to end.

    Only texts that may have copies are moved; equal ones are combined before that.
    """
    keyed = docs.filter(F.octet_length("text") >= WINDOW).select(text_key(F.col("text")).alias("key"), "text")
    copied = cut_lineage(keyed.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size")).filter("n > 1"))
    placed = with_maybe(keyed, copied, "key")
    distinct = placed.filter("not maybe").select("key", "text").union(placed.filter("maybe").select("key", "text").dropDuplicates(["key"]))
    return distinct, copied.select("key", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))


def find_repeats(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """The stretches of every text that are covered by repeated windows: ``key`` (the text's hash) and
    ``spans``, an array of ``start`` and ``end`` bytes that may overlap."""
    keyed, copies = without_copies(docs)
    names = ["head", "whole", "start", "first", "last"]

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [anchors(np.frombuffer(as_bytes(t), np.uint8)) for t in batch["text"]]
            yield pd.DataFrame(rows, columns=names).assign(key=batch["key"].to_numpy())

    chosen = keyed.mapInPandas(choose, ", ".join(f"{c} array<bigint>" for c in names) + ", key bigint")
    marks = chosen.select("key", F.explode(F.arrays_zip(*names)).alias("m")).select("key", "m.*")
    marks = cut_lineage(marks.withColumn("anchor", F.col("start")).withColumn("need", F.lit(HEAD)).select(MARK_COLUMNS))
    compared, repeats = comparable_marks(keyed, marks)
    marked = cut_lineage(compared.groupBy("key").agg(F.collect_set(F.struct("start", "first", "last", "need")).alias("marks")))
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Key ranges from a sample of suffix heads; they only balance the load.
    sample = marked.select("key", F.explode("marks.start").alias("start")).orderBy(F.xxhash64("key", "start")).limit(20 * parts)
    head = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.lit(HEAD)).alias("head")
    heads = sorted(bytes(r["head"]) for r in keyed.join(F.broadcast(sample), "key").select(head).distinct().collect())
    splitters = heads[:: max(1, -(-len(heads) // parts))][1:]
    runs = cut_lineage(sorted_runs(keyed.join(marked, "key"), splitters, parts))
    # Every key range gets a task of its own; dealt by hash, several would meet in one task while others had none.
    placed = runs.filter("part >= 0").repartitionById(parts, "part")
    merged = placed.groupBy("need", "part").applyInPandas(merge_runs, "key bigint, start bigint, end bigint")
    local = runs.filter("part < 0").select(F.explode(F.arrays_zip("keys", "firsts", "ends")).alias("s")).select("s.*").toDF("key", "start", "end")
    found = reduce(DataFrame.union, [merged, local, copies, *repeats])
    return found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the bytes left).

    Every byte that a repeated 400-byte string covers goes, in all places where it occurs. What is repeated is
    judged on the texts as given. Null texts count as empty, texts under 400 bytes stay whole, and repeated
    rows are repeats of each other. The rest of a text may begin or end inside a character, so it
    is binary.
    """
    spans = cut_lineage(find_repeats(docs))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                raw = as_bytes(text)
                edges = np.zeros(len(raw) + 1, np.int64)
                for span in spans if spans is not None else []:
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(raw), int(gone.sum()), n_spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=batch["doc_id"].to_numpy())

    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("key"))
    kind = dict(docs.dtypes)["doc_id"]
    return keyed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInPandas(
        cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated, and the digest of what is left."""
    left = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
