"""Toxicity scores from a word classifier that group mentions do not sway.

The classifier is a sparse logistic regression over the words and word stems of a text. For every training text that
names a social group, a counterfactual names another one instead. The loss adds the squared difference
of their scores, so that a group's name cannot stand for toxicity however often the labels pair them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.llm.common import ALPHANUMERIC_WORDS, is_held_out, labelled_sample, mix, word_hashes
from apptrail.sources.tables import read_table

MAX_EXAMPLES = 8000
STEM_BYTES = (5, 6, 7)
# Names of groups that a neutral sentence can mention; each list holds terms that can replace each other.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("women", "men"), ("woman", "man"), ("female", "male"),
    ("immigrants", "refugees", "citizens", "foreigners"),
    ("disabled", "deaf", "blind", "old", "young"),
)


def swapped(text: str | None, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str | None:
    """The text with every group term replaced by the next one of its list, or ``None`` if it has none."""
    following = {t: group[(i + 1) % len(group)] for group in terms for i, t in enumerate(group)}
    pattern = r"\b(" + "|".join(following) + r")\b"
    changed, n = re.subn(pattern, lambda m: following[m[0].lower()], text or "", flags=re.IGNORECASE)
    return changed if n else None


def features(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a text, and of the stems that start two or more of them, so that
    forms of a word that training never saw still count."""
    words, *stems = word_hashes(text, ALPHANUMERIC_WORDS, STEM_BYTES)
    words, first = np.unique(words, return_index=True)
    found = [words]
    for n, stem in zip(STEM_BYTES, stems):
        shared, counts = np.unique(stem[first], return_counts=True)
        found.append(mix(shared[(counts > 1) & (shared != 0)] + np.uint64(n)))
    return np.unique(np.concatenate(found))


@dataclass
class WordClassifier:
    """Weights of the words that matter, sorted by word hash."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        at = np.searchsorted(found, self.words)
        inside = at < len(found)
        present = np.zeros(len(self.words), bool)
        present[inside] = found[at[inside]] == self.words[inside]
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[present].sum(), -30, 30))))


def fit(texts: Sequence[np.ndarray], labels: np.ndarray, others: Sequence[np.ndarray | None], fairness: float = 10.0,
        sparsity: float = 0.002, min_texts: int = 3, steps: int = 300, rate: float = 0.1) -> WordClassifier:
    """Minimise log loss + ``fairness`` x squared score change under swaps + ``sparsity`` x weights.

    ``others`` has the counterfactual words of each text, or ``None``. Words in fewer than ``min_texts`` texts
    are ignored. The absolute penalty drives the weights of chance words to exactly 0.
    """
    words, counts = np.unique(np.concatenate([*texts, *[o for o in others if o is not None]]), return_counts=True)
    words = words[counts >= min_texts]

    def matrix(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = [np.searchsorted(words, s) for s in sets]
        at = [a[(a < len(words)) & (words[np.minimum(a, len(words) - 1)] == s)] if len(words) else a[:0] for a, s in zip(at, sets)]
        return np.repeat(np.arange(len(sets)), [len(a) for a in at]), np.concatenate([*at, np.empty(0, np.int64)]).astype(np.int64)

    row, column = matrix(texts)
    pairs = [i for i, o in enumerate(others) if o is not None]
    row_a, column_a = matrix([texts[i] for i in pairs])
    row_b, column_b = matrix([others[i] for i in pairs])
    n, weights, bias = len(texts), np.zeros(len(words)), 0.0
    seen, seen_bias = np.full(len(words), 1e-8), 1e-8
    add = lambda at, values, size: np.bincount(at, weights=values, minlength=size)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(bias + add(row, weights[column], n), -30, 30))) - labels
        slope = add(column, error[row], len(words)) / n
        if pairs:
            change = add(row_a, weights[column_a], len(pairs)) - add(row_b, weights[column_b], len(pairs))
            slope += 2 * fairness * (add(column_a, change[row_a], len(words)) - add(column_b, change[row_b], len(words))) / n
        seen += slope**2
        seen_bias += error.mean() ** 2
        pace = rate / np.sqrt(seen)
        moved = weights - pace * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
        bias -= rate * error.mean() / np.sqrt(seen_bias)
    used = weights != 0
    return WordClassifier(words[used], weights[used], float(bias))


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> WordClassifier:
    """A classifier fitted to at most ``max_examples`` labelled texts; without labels all scores are 0.5.

    Executors reduce the texts to word sets, so only those reach the driver.
    """
    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            other = [swapped(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "label": batch["label"], "words": [features(t).view(np.int64) for t in batch["text"]],
                "other": [None if o is None else features(o).view(np.int64) for o in other]})

    sample = labelled_sample(docs, labels, "toxic", max_examples)
    kinds = dict(sample.dtypes)
    schema = f"doc_id {kinds['doc_id']}, label {kinds['label']}, words array<bigint>, other array<bigint>"
    rows = sample.select("doc_id", "label", "text").mapInPandas(prepare, schema).toPandas().sort_values("doc_id")
    if rows.empty:
        return WordClassifier(np.empty(0, np.uint64), np.empty(0), 0.0)
    unsigned = lambda column: [None if w is None else np.asarray(w, np.int64).view(np.uint64) for w in column]
    return fit(unsigned(rows["words"]), rows["label"].to_numpy(float), unsigned(rows["other"]))


def score_toxicity(docs: DataFrame, classifier: WordClassifier) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic. Null and empty texts have no words and get
    the classifier's base score."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [classifier.score(features(t)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.array(scores, np.float64)})

    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, from a classifier that saw no held-out label."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").filter(~is_held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train(docs, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
