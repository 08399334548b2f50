"""A byte-level convolutional network that rates the quality of whole texts.

Filters four bytes wide slide over overlapping chunks of the text. Each chunk keeps the highest
response of every filter; the text is summarised by the highest and the mean of those over its chunks, and a
logistic unit turns them into one probability. No text is cut short: a longer one has more chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.llm.common import is_held_out, labelled_sample
from apptrail.sources.tables import read_table

CHUNK, STRIDE, WIDTH, FILTERS = 256, 192, 4, 24
MAX_EXAMPLES = 3000


def chunks(text: str | None) -> np.ndarray:
    """The overlapping chunks of a text, one per row; an empty text is one chunk of zeros."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    count = max(1, -(-(len(raw) - (CHUNK - STRIDE)) // STRIDE))
    padded = np.zeros((count - 1) * STRIDE + CHUNK, np.uint8)
    padded[: len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


class ByteNetwork:
    """``filters[j, b, f]`` is what byte value ``b`` at offset ``j`` adds to filter ``f``."""

    def __init__(self, texts: Sequence[np.ndarray], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.05, (WIDTH, 256, FILTERS)).astype(np.float32)
        # Each filter starts out looking for a run of bytes that some text holds.
        for f in range(FILTERS):
            text = texts[rng.integers(len(texts))]
            chunk = text[rng.integers(len(text))]
            start = rng.integers(CHUNK - WIDTH)
            self.filters[np.arange(WIDTH), chunk[start : start + WIDTH], f] += 0.5
        self.weights = np.zeros(2 * FILTERS, np.float32)
        self.bias = np.zeros(1, np.float32)

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of every filter in each chunk, and where it was."""
        best = np.empty((len(rows), FILTERS), np.float32)
        place = np.empty((len(rows), FILTERS), np.int64)
        for i in range(0, len(rows), 32):
            part = rows[i : i + 32]
            total = self.filters[0][part[:, : CHUNK - WIDTH + 1]]
            for j in range(1, WIDTH):
                total += self.filters[j][part[:, j : CHUNK - WIDTH + 1 + j]]
            place[i : i + 32] = total.argmax(axis=1)
            best[i : i + 32] = total.max(axis=1)
        return np.maximum(best, 0), place

    def summary(self, best: np.ndarray) -> np.ndarray:
        return np.concatenate([best.max(axis=0), best.mean(axis=0)])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.summary(self.responses(chunks(text))[0]) @ self.weights + self.bias[0], -30, 30))))

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.02, seed: int = 0) -> None:
        """Adam on the log loss, 32 texts at a time. Only the winning place of each filter in a chunk
        gets a gradient, as the others did not affect the score."""
        rng = np.random.default_rng(seed)
        params = [self.filters, self.weights, self.bias]
        means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), 32):
                batch = order[at : at + 32]
                rows = np.concatenate([texts[i] for i in batch])
                ends = np.cumsum([len(texts[i]) for i in batch])
                best, place = self.responses(rows)
                grads = [np.zeros_like(p) for p in params]
                pull = np.zeros_like(best)
                for i, end in zip(batch, ends):
                    start = end - len(texts[i])
                    own = best[start:end]
                    x = self.summary(own)
                    error = 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias[0], -30, 30))) - labels[i]
                    grads[1] += error * x
                    grads[2] += error
                    pull[start:end] += error * self.weights[FILTERS:] / len(own)
                    pull[start + own.argmax(axis=0), np.arange(FILTERS)] += error * self.weights[:FILTERS]
                pull[best <= 0] = 0
                columns = np.broadcast_to(np.arange(FILTERS), pull.shape)
                for j in range(WIDTH):
                    np.add.at(grads[0][j], (np.take_along_axis(rows, place + j, axis=1), columns), pull)
                step += 1
                for p, g, m, v in zip(params, grads, means, squares):
                    g /= len(batch)
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ByteNetwork | None:
    """A network fitted to at most ``max_examples`` labelled texts, or ``None`` without both classes."""
    sample = labelled_sample(docs, labels, "quality", max_examples).select("label", "text").orderBy("doc_id").collect()
    known = np.array([r["label"] for r in sample], np.float32)
    if len(set(known.tolist())) < 2:
        return None
    texts = [chunks(r["text"]) for r in sample]
    network = ByteNetwork(texts)
    network.fit(texts, known)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good. Null and empty texts get the score
    of an empty text; without a network every score is 0.5."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [0.5 if network is None else network.score(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.array(scores, np.float64)})

    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, from a network that saw no held-out label."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").filter(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs, train(docs, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
