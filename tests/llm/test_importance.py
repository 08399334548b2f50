"""Importance resampling against a version that handles one feature at a time."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from apptrail.llm import importance


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least_words):
    bucket = lambda f: zlib.crc32(f) % 10_000
    s, t = (collections.Counter(bucket(f) for _, text in rows for f in features(text)[1]) for rows in (docs, target))
    ratio = lambda b: (t[b] + 1.0) * (s.total() + 10_000) / ((s[b] + 1.0) * (t.total() + 10_000))
    gain = lambda b: math.floor(1000 * math.log(ratio(b)))
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    place = {id(r): i + 1 for i, r in enumerate(eligible[: percent * len(eligible) // 100])}
    return collections.Counter((*r, place.get(id(r))) for r in rows)


@pytest.mark.parametrize("chunk", [64, 1 << 20])
def test_drawn_documents_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(importance.text_features, "__defaults__", (chunk,))
    rng = random.Random(5)
    word = lambda: rng.choice(["Übung", "school", "Exam", "x1", "the", "of", "été", "A" * 70])
    texts = [rng.choice([" ", ", ", "--"]).join(word() for _ in range(rng.randrange(60))) for _ in range(150)]
    docs = [*enumerate([None, "", "  .. ", "one", "one two", "x" * 3000, *texts, texts[7]]), (3, texts[8]), (None, texts[9])]
    target = [(0, "school exam of the school"), (1, None), (2, "Exam Exam exam")]
    frame = spark.createDataFrame([(i, t, 1, "b", "r") for i, t in docs], "doc_id long, text string, n_words long, bucket string, range string")
    found = importance.draw_documents(frame.repartition(3), spark.createDataFrame(target, "item_id long, text string"), 30, 10).collect()
    assert collections.Counter(map(tuple, found)) == expected(docs, target, 30, 10)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_documents(empty, empty).collect() == []
    alone = importance.draw_documents(spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string"), empty, 100).first()
    assert (alone["n_words"], alone["rank"]) == (40, 1)


def test_hashes_are_xxhash64():
    data = random.Random(1).randbytes(4000)
    sizes = np.array([*range(140), 1000, 3000])
    starts = np.arange(len(sizes))
    lanes = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data + bytes(40), np.uint8), 8).copy().view("<u8").ravel()
    assert importance.xxhash64(lanes, starts, sizes).tolist() == [xxhash.xxh64_intdigest(data[a : a + n]) for a, n in zip(starts, sizes)]


def test_features_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(importance, "xxhash64", lambda lanes, starts, sizes: np.full(len(starts), 15, np.uint64))
    found = importance.features([(0, b"ab ba ab ac abababababab abababababac", 0)])
    assert len(found.count) == 5 + 5 + 4 and found.count.sum() == 6 + 5 + 4
