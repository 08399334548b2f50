"""Scores of the n-gram automaton against a model computed word by word from plain counts."""

import collections
import math
import re

import pytest
from pyspark.sql import functions as F

from apptrail.llm import language_model

# The extra columns have names that the operator uses itself.
SCHEMA = "doc_id long, text string, row string, block long, score string"
WORDS = "the cat sat on a mat and The dog ran off with it".split()
LONG = " ".join(WORDS[(i * i) % 13] for i in range(9000))
TEXTS = ["the cat sat on the mat", "the cat ran off", "The CAT\tsat\non the mat", "", None, " \n ", "unknown words here", "a" * 5000 + " cat", LONG]


def expected(rows, trained, order, prior):
    """Per row, from plain counts: tokens, known tokens, the score by single words and that of the model."""
    def tokens(text):
        return ["<start>", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "<end>"]

    counts = collections.Counter()
    for doc_id, text in rows:
        if trained(doc_id):
            t = tokens(text)
            counts.update(tuple(t[i : i + n]) for n in range(1, order + 1) for i in range(len(t) - n + 1))
    single = {g: c for g, c in counts.items() if len(g) == 1 and g != ("<start>",)}
    total, kinds = sum(single.values()), len(single)

    def chance(context, word):
        if not context:
            return (single.get((word,), 0) + 1) / (total + kinds + 1)
        return (counts[context + (word,)] + prior * chance(context[1:], word)) / (counts[context] + prior)

    found = []
    for doc_id, text in rows:
        t = tokens(text)
        score = sum(math.log10(chance(tuple(t[max(0, i - order + 1) : i]), t[i])) for i in range(1, len(t)))
        base = sum(math.log10(chance((), w)) for w in t[1:])
        found.append((doc_id, len(t) - 1, sum((w,) in single for w in t[1:]), total, round(base, 4), round(score, 4)))
    return collections.Counter(found)


@pytest.mark.parametrize("order,block_tokens", [(1, 50), (2, 50), (3, 50), (3, 1 << 20)])
def test_scores_match_plain_counts(spark, monkeypatch, order, block_tokens):
    monkeypatch.setattr(language_model.token_pieces, "__defaults__", (300,))
    rows = [*enumerate(TEXTS), (3, "repeated id"), (None, "no id at all")]
    docs = spark.createDataFrame([(i, t, "r", 1, "s") for i, t in rows], SCHEMA).repartition(3)
    scored = language_model.score_texts(docs, F.col("doc_id") % 4 != 1, order, 2.0, block_tokens).collect()
    got = collections.Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4), round(r.score, 4)) for r in scored)
    assert got == expected(rows, lambda i: i is not None and i % 4 != 1, order, 2.0)


def test_probabilities_after_a_context_sum_to_one(spark):
    known = ["a", "b", "c"]
    docs = spark.createDataFrame([(0, "a b a c a b"), *[(i + 1, f"a {w}") for i, w in enumerate([*known, "new"])], (9, "a")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") == 0, 2, 1.0).collect()}
    # Each text "a w" ends like the single word w: what is left after taking off its start and its end is the chance of w after a.
    ends = {w: score[i + 1] for i, w in enumerate([*known, "new"])}
    counts, total, kinds = {"a": 3, "b": 2, "c": 1}, 7, 4
    end_chance = lambda w: ((1 if w == "b" else 0) + 2 / (total + kinds + 1)) / (counts.get(w, 0) + 1)
    start = math.log10((1 + 4 / (total + kinds + 1)) / 2)
    after_a = sum(10 ** (s - start) / end_chance(w) for w, s in ends.items()) + 10 ** (score[9] - start)
    assert after_a == pytest.approx(1)


def test_without_texts_or_training(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(empty, F.lit(True)).collect() == []
    alone = language_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first()
    assert (alone.n_tokens, alone.n_known, alone.train_tokens, alone.base_score, alone.score) == (3, 0, 0, 0, 0)
