"""Finding benchmark passages in documents by winnowing.

Both sides are cut into runs of six words, and each window of eight runs keeps its smallest hash. Two
texts that share thirteen words in a row share all runs of a window, hence a kept hash, so joining
the kept hashes finds every such pair. The hits are then extended on the full word sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage
from apptrail.llm.common import ALPHANUMERIC_WORDS, gram_hashes, small_side, text_key, word_hashes
from apptrail.sources.tables import read_table

WINDOW_WORDS = 13
RUN_WORDS = 6
HIT_PERCENT = 5


def fingerprints(words: np.ndarray, short_lengths: frozenset[int] = frozenset()) -> np.ndarray:
    """The hashes kept for a text, and those of all its runs of the given lengths below a window."""
    runs = WINDOW_WORDS - RUN_WORDS + 1
    grams = gram_hashes(words, RUN_WORDS)
    kept = [np.lib.stride_tricks.sliding_window_view(grams, runs).min(axis=1)] if len(grams) >= runs else []
    kept += [gram_hashes(words, n) for n in short_lengths]
    return np.unique(np.concatenate(kept)).view(np.int64) if kept else np.empty(0, np.int64)


def passages(words: np.ndarray) -> set[tuple[int, bytes]]:
    """The fingerprints of an item, each with the words of the windows that keep it: 20 at most, as they share a run.

    An item shorter than a window has one fingerprint, its whole sequence.
    """
    if len(words) < WINDOW_WORDS:
        return {(int(h), words.tobytes()) for h in gram_hashes(words, len(words)).view(np.int64)} if len(words) else set()
    grams = gram_hashes(words, RUN_WORDS)
    runs = np.lib.stride_tricks.sliding_window_view(grams, WINDOW_WORDS - RUN_WORDS + 1)
    kept = runs.argmin(axis=1) + np.arange(len(runs))
    first = np.flatnonzero(np.diff(kept, prepend=-1))
    ends = np.append(first[1:], len(kept)) - 1 + WINDOW_WORDS
    return {(int(h), words[i:j].tobytes()) for h, i, j in zip(grams[kept[first]].view(np.int64), first, ends)}


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """One row for each passage of each item: ``item_id``, ``print`` and ``words``, the hashes of its words. However
    long an item is, its rows stay short. Items without words have none."""
    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"]):
                rows = [(item_id, h, np.frombuffer(w, np.int64)) for h, w in passages(word_hashes(text, ALPHANUMERIC_WORDS))]
                yield pd.DataFrame(rows, columns=["item_id", "print", "words"])

    texts = benchmark.select(F.col("item_id").cast("string"), "text")
    return cut_lineage(texts.mapInPandas(prepare, "item_id string, print bigint, words array<bigint>"))


def candidate_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each document that shares fingerprints with items: the items' passages that have them."""
    lengths = items.select(F.size("words").alias("n")).filter(F.col("n") < WINDOW_WORDS).distinct().collect()
    short = frozenset(r["n"] for r in lengths)

    def winnow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprints(word_hashes(t, ALPHANUMERIC_WORDS), short) for t in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc"], "key": batch["key"], "prints": prints})

    kind = dict(docs.dtypes)["doc_id"]
    keyed = docs.select(F.col("doc_id").alias("doc"), text_key(F.col("text")).alias("key"), "text")
    prints = keyed.mapInPandas(winnow, f"doc {kind}, key bigint, prints array<bigint>")
    shared = prints.select("doc", "key", F.explode("prints").alias("print")).join(small_side(items), "print").select("doc", "key", "item_id", "words")
    found = shared.distinct().groupBy("doc", "key").agg(F.collect_list(F.struct("item_id", "words")).alias("items"))
    return cut_lineage(found)


def word_hits(words: np.ndarray, passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in an occurrence of any passage's window, and which passages have a window that occurs."""
    edges, occurs = np.zeros(len(words) + 1, np.int64), np.zeros(len(passages), bool)
    lengths = np.array([min(WINDOW_WORDS, len(p)) for p in passages], np.int64)
    for n in np.unique(lengths).tolist():
        grams, which = gram_hashes(words, n), np.flatnonzero(lengths == n)
        windows = [gram_hashes(passages[i], n) for i in which]
        owner, windows = np.repeat(which, [len(w) for w in windows]), np.concatenate(windows)
        occurs[owner[np.isin(windows, grams)]] = True
        starts = np.flatnonzero(np.isin(grams, windows))
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + n, -1)
    return np.cumsum(edges[:-1]) > 0, occurs


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``,
    ``contaminated``, and ``spans``, the word ranges hit (start, end).

    A window is thirteen consecutive words of an item, or a shorter item's whole text. A document is
    contaminated if at least a twentieth of its words lie in occurrences of windows. Null texts have no words and no
    hits; repeated item ids count once, and an item without an id adds hits but no id. An
    empty benchmark hits nothing.
    """
    candidates = small_side(candidate_items(docs, benchmark_passages(benchmark)), F.size("items"))

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, items in zip(batch["text"], batch["items"]):
                words = word_hashes(text, ALPHANUMERIC_WORDS)
                items = [] if items is None else items
                hit, occurs = word_hits(words, [np.asarray(i["words"], np.int64).view(np.uint64) for i in items])
                ids = sorted({i["item_id"] for i, o in zip(items, occurs) if o and i["item_id"] is not None})
                ends = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
                rows.append((len(words), int(hit.sum()), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), ends.reshape(-1, 2).tolist()))
            out = pd.DataFrame(rows, columns=["n_words", "n_hit", "n_items", "items_sha256", "spans"])
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), out], axis=1)

    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    same = keyed["doc_id"].eqNullSafe(candidates["doc"]) & (keyed["text_key"] == candidates["key"])
    joined = keyed.join(candidates, same, "left").select("doc_id", "text_key", "text", "items")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text_key bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, spans array<array<bigint>>"
    contaminated = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= HIT_PERCENT * F.col("n_words"))
    return joined.mapInPandas(extend, schema).withColumn("contaminated", contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    bad = find_contamination(docs, benchmark).filter("contaminated").select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    bad = small_side(cut_lineage(bad))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    return keyed.join(bad, keyed["id"].eqNullSafe(bad["bad_id"]) & (keyed["key"] == bad["bad_key"]), "left_anti").select("row.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark passages."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans")
