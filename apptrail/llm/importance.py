"""Drawing the documents that resemble a target set, by importance resampling on hashed n-grams.

Every run of one to three words is a feature and falls into one of a fixed number of buckets. A bucket's gain is the log ratio
of its share in the target to its share in the corpus, and a document's weight is the sum of the gains over its
features. Adding Gumbel noise to the weights and keeping the highest sums draws documents in proportion to their weights,
without replacement.

Most features repeat, so each batch of texts is interned first: an open-addressed table finds the distinct features,
and a feature's bucket is computed once.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage
from apptrail.llm.common import ALPHANUMERIC_WORDS
from apptrail.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
CHUNK_BYTES = 1 << 20

SPACE = re.compile(rb" ")

# The multipliers of 64-bit xxHash.
P1, P2, P3, P4, P5 = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


def _rotate(h: np.ndarray, bits: int) -> np.ndarray:
    return h << np.uint64(bits) | h >> np.uint64(64 - bits)


def _round(h, lane: np.ndarray) -> np.ndarray:
    return _rotate(h + lane * P2, 31) * P1


def xxhash64(lanes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The xxHash64, with seed 0, of many stretches of a buffer at once; ``lanes`` holds the eight bytes from each position on."""
    h, at, left = np.full(len(starts), P5), starts.copy(), sizes.copy()
    long = np.flatnonzero(sizes >= 32)
    if len(long):
        with np.errstate(over="ignore"):
            state = [np.full(len(long), v) for v in (P1 + P2, P2, np.uint64(0), np.uint64(0) - P1)]
        todo = np.arange(len(long))
        while len(todo):
            rows = long[todo]
            for i in range(4):
                state[i][todo] = _round(state[i][todo], lanes[at[rows] + 8 * i])
            at[rows] += 32
            left[rows] -= 32
            todo = todo[left[rows] >= 32]
        merged = _rotate(state[0], 1) + _rotate(state[1], 7) + _rotate(state[2], 12) + _rotate(state[3], 18)
        for v in state:
            merged = (merged ^ _round(np.uint64(0), v)) * P1 + P4
        h[long] = merged
    h += sizes.astype(np.uint64)
    for _ in range(3):
        rows = np.flatnonzero(left >= 8)
        h[rows] = _rotate(h[rows] ^ _round(np.uint64(0), lanes[at[rows]]), 27) * P1 + P4
        at[rows] += 8
        left[rows] -= 8
    rows = np.flatnonzero(left >= 4)
    h[rows] = _rotate(h[rows] ^ (lanes[at[rows]] & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
    at[rows] += 4
    left[rows] -= 4
    for _ in range(3):
        rows = np.flatnonzero(left >= 1)
        h[rows] = _rotate(h[rows] ^ (lanes[at[rows]] & np.uint64(0xFF)) * P5, 11) * P1
        at[rows] += 1
        left[rows] -= 1
    h = (h ^ h >> np.uint64(33)) * P2
    h = (h ^ h >> np.uint64(29)) * P3
    return h ^ h >> np.uint64(32)


def same_bytes(lanes: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the stretches from ``a`` and from ``b`` on hold the same bytes."""
    same, todo, at = np.ones(len(a), bool), np.flatnonzero(a != b), 0
    while len(todo):
        unread = np.maximum(0, 8 - (sizes[todo] - at)).astype(np.uint64) * np.uint64(8)
        equal = (lanes[a[todo] + at] ^ lanes[b[todo] + at]) << unread == 0
        same[todo[~equal]] = False
        at += 8
        todo = todo[equal & (sizes[todo] > at)]
    return same


def intern(lanes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct stretches: the number of each stretch, and one stretch for each number.

    An open-addressed table with linear probing takes all stretches side by side. One that finds its slot taken by other
    bytes tries the next slot, so that equal hashes of different bytes do no harm.
    """
    keys = xxhash64(lanes, starts, sizes)
    places = 1 << max(4, int(2 * len(starts) - 1).bit_length())
    owner, slot = np.full(places, -1), (keys & np.uint64(places - 1)).astype(np.int64)
    todo = np.arange(len(starts))
    while len(todo):
        free = owner[slot[todo]] < 0
        owner[slot[todo[free]]] = todo[free]
        found = owner[slot[todo]]
        match = (keys[found] == keys[todo]) & (sizes[found] == sizes[todo])
        match[match] = same_bytes(lanes, starts[found[match]], starts[todo[match]], sizes[todo[match]])
        todo = todo[~match]
        slot[todo] = (slot[todo] + 1) & (places - 1)
    used = np.flatnonzero(owner >= 0)
    number = np.empty(places, np.int64)
    number[used] = np.arange(len(used))
    return number[slot], owner[used]


class Features(NamedTuple):
    """The features of a batch of texts: for each occurrence its text, its number among the distinct features and
    whether it is a single word; for each distinct feature its bucket and count."""

    text: np.ndarray
    number: np.ndarray
    is_word: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def features(parts: list[tuple[int, bytes, int]]) -> Features:
    """The features of texts given as (text number, bytes with spaces between words, leading words that only give context)."""
    raw = np.frombuffer(b" " + b" ".join(p[1] for p in parts) + b" ", np.uint8)
    sizes = np.array([len(p[1]) + 1 for p in parts], np.int64)
    in_word = raw != 32
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    part = np.searchsorted(np.cumsum(sizes), first - 1, side="right")
    # One space after each word, whatever stood between them: a run of words is then one stretch of the buffer.
    ends = np.cumsum(last - first + 1) - 1
    starts = ends - (last - first)
    kept = raw[in_word | np.concatenate([[False], in_word[:-1]])]
    buffer = np.concatenate([kept, np.zeros(40, np.uint8)])
    lanes = np.lib.stride_tricks.sliding_window_view(buffer, 8).copy().view("<u8").ravel()
    place = np.arange(len(first)) - np.searchsorted(part, part, side="left")
    context = np.array([p[2] for p in parts], np.int64)[part] if len(part) else place
    runs = []
    for n in range(1, LONGEST_RUN + 1):
        end = np.flatnonzero((place >= n - 1) & (place >= context))
        runs.append((starts[end - n + 1], ends[end], part[end]))
    begin, end, part = (np.concatenate(v) for v in zip(*runs))
    number, example = intern(lanes, begin, end - begin)
    view = memoryview(kept.tobytes())
    crc = [zlib.crc32(view[a:b]) for a, b in zip(begin[example].tolist(), end[example].tolist())]
    text = np.array([p[0] for p in parts], np.int64)[part]
    return Features(text, number, np.arange(len(text)) < len(runs[0][0]), np.array(crc, np.int64) % BUCKETS, np.bincount(number, minlength=len(example)))


def text_features(texts: pa.Array, chunk: int = CHUNK_BYTES) -> Iterator[Features]:
    """The features of each text, numbered as in ``texts``, in batches of about ``chunk`` bytes. Longer texts
    are cut at spaces, and each part repeats the last words of the one before as context."""
    parts, filled = [], 0
    for i, text in enumerate(texts):
        words, at, before = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(ALPHANUMERIC_WORDS), 0, b""
        while at < len(words):
            cut = SPACE.search(words, at + chunk)
            end = cut.start() if cut else len(words)
            part = before + words[at:end]
            parts.append((i, part, before.count(b" ")))
            filled, at = filled + len(part), end
            before = b"".join(w + b" " for w in part.rsplit(None, LONGEST_RUN - 1)[1 - LONGEST_RUN :]) if at < len(words) else b""
            if filled >= chunk:
                yield features(parts)
                parts, filled = [], 0
    if parts:
        yield features(parts)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. Each task adds up its own share first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for f in text_features(batch.column(0)):
                np.add.at(total, f.bucket, f.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for r in rows:
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the smoothed shares in target and corpus, rounded down."""
    corpus_size, target_size = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_size / ((s + 1.0) * target_size))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for f in text_features(batch.column(1)):
                for total, values in zip(sums, (f.is_word, None, gains[f.bucket][f.number])):
                    total += np.bincount(f.text, values, minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, those most like the ``target`` texts being likeliest.

    Returns each document's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (the weight plus noise that follows from the
    seed and the id) and ``rank`` (1, 2, 3 and so on by falling score, then by id; null if not drawn). Null and empty texts have no
    features and the weight 0. Repeated rows are ranked one by one. A null id counts as an empty one and comes last in a tie. Without
    target texts the gains tell only how common a feature is. An empty table gives no rows.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")
    scored = cut_lineage(importance_weights(docs, target).select("*", (F.col("weight") + noise).alias("score")))

    # Rank by parts: sort into ranges, then number each range from where the one before ends.
    eligible = F.col("n_words") >= least_words
    order = [eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranges = cut_lineage(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range").agg(F.count("*").alias("size"))
    offsets = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("offset"))
    drawn = percent * scored.filter(eligible).count() // 100
    rank = F.col("offset") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(F.broadcast(offsets), "range").withColumn("rank", rank).select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a twentieth of ``documents`` so that they resemble the ``benchmark`` texts."""
    drawn = draw_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
