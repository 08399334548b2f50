"""The corpus operators on small made-up texts, against brute force or results known by construction."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from apptrail.llm import (
    decontamination, licenses, mixing, near_duplicates, page_text, quality_classifier, quality_rules, repeated_passages,
    sharding, toxicity,
)
from apptrail.llm.common import with_maybe

# The extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, row string, key long, words string"


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("alpha brook cedar delta ember fjord grove haze isle jade knoll lake".split()) + str(rng.randrange(400)) for _ in range(n)]


def table(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "web", "r", i % 3, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 300)
    near = base[:100] + ["changed"] + base[101:]
    far = [w if i % 8 else "other" for i, w in enumerate(base)]
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base), None, "", " \n\t ", "two words", "Two  words",
             " ".join(words(2, 400)), " ".join(words(2, 400)[150:260] + words(3, 90)), " ".join(words(4, 60)), "é" * 500 + " end"]
    odd = spark.createDataFrame([(None, "without an id", None, None, None, None, None), (7, "two words", "en", "web", "r", 1, None)], SCHEMA)
    return table(spark, texts).union(odd).cache()


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_brute_force(spark, docs):
    rows = docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    sets, root = {r.doc_id: shingle_set(r.text) for r in rows}, {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is None:
            assert (r.component_id, r.kept) == (None, False)
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({d for d in root if root[d] == d})


def test_one_row_stays_of_repeated_rows_without_an_id(spark):
    texts = ["two words", "two words", " ".join(words(6, 50)), " ".join(words(6, 50)), None, None]
    docs = spark.createDataFrame([(None, t, "en", "web", "r", 1, None) for t in texts], SCHEMA)
    kept = [r.text for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted(set(texts), key=str)


def test_key_bitmap_marks_every_key_and_few_other_rows(spark):
    rows = spark.range(5000).select(F.struct(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("x")).alias("key"), "id")
    found = {r.id: r.maybe for r in with_maybe(rows, rows.filter("id % 7 = 0"), "key").collect()}
    assert len(found) == 5000
    assert all(found[i] for i in range(0, 5000, 7))
    assert sum(found[i] for i in range(5000) if i % 7) < 5
    assert not with_maybe(rows, rows.limit(0), "key").filter("maybe").count()


def test_large_group_of_variants_is_compared_without_all_pairs(spark):
    rng, base = random.Random(5), words(5, 120)
    texts = []
    for n_changes in [0] + [1, 2, 5, 8] * 20:
        variant = list(base)
        for at in rng.sample(range(120), n_changes):
            variant[at] = f"new{rng.random()}"
        texts.append(" ".join(variant))
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(sets)))
    for _ in range(3):
        for a, b in itertools.permutations(range(len(sets)), 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert found == dict(enumerate(root))


def test_long_chains_close_in_few_passes(spark, monkeypatch):
    order, passes = list(range(1000)), []
    random.Random(3).shuffle(order)
    nodes = [f"{n:04}".encode() for n in order]
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (b"x", b"y")], "a binary, b binary")
    store = near_duplicates.split_join
    monkeypatch.setattr(near_duplicates, "split_join", lambda *a: passes.append(1) or store(*a))
    found = {bytes(r.node): bytes(r.root) for r in near_duplicates.connect(edges).collect()}
    assert found == dict.fromkeys(nodes, b"0000") | {b"x": b"x", b"y": b"x"}
    assert len(passes) <= 15


def test_every_two_members_of_a_bucket_meet_over_several_rounds(spark):
    node = F.col("id").cast("string").cast("binary")
    members = spark.range(40).select(F.lit(1).alias("band"), F.struct(F.col("id").alias("weight"), node.alias("node")).alias("rank"),
                                     F.lit(100).alias("size"), F.lit(1).alias("at"), node.alias("root"))
    met, slots, rounds = [], 1, 0
    while not members.isEmpty():
        pairs, members = near_duplicates.meet_pivots(members, slots, 85)
        met += [tuple(sorted((int(r.a), int(r.b)))) for r in pairs.collect()]
        slots, rounds = slots * 8, rounds + 1
    assert rounds > 2
    assert sorted(met) == list(itertools.combinations(range(40), 2))


def test_key_ranges_are_merged_in_tasks_of_their_own(spark, monkeypatch):
    def where(runs):
        return pd.DataFrame({"key": [TaskContext.get().partitionId()], "start": [runs["part"].iloc[0]], "end": [-1]})

    monkeypatch.setattr(repeated_passages, "merge_runs", where)
    letters = random.Random(1)
    # The passages are random letters made up for this test; each stands in two texts.
    passages = ["".join(letters.choices("abcdefgh", k=600)) for _ in range(100)]
    texts = spark.createDataFrame([(f"{n} {p}",) for p in passages for n in (1, 2)], "text string")
    placed = repeated_passages.find_repeats(texts, parts=16).select("key", F.explode("spans").alias("s")).filter("s.end = -1").select("key", "s.start").collect()
    assert len({r.start for r in placed}) == len({r.key for r in placed}) == 16


@pytest.mark.parametrize("most_alike", [2000, 2, 0])
def test_repeated_passages_match_brute_force(spark, docs, monkeypatch, most_alike):
    monkeypatch.setattr(repeated_passages, "MOST_ALIKE", most_alike)
    footer = " ".join(words(40, 70))
    docs = docs.union(table(spark, [" ".join(words(41 + i, 60)) + footer + " ".join(words(51 + i, 60)) for i in range(6)]))
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    counts = {}
    for _, raw in texts:
        for i in range(len(raw) - 399):
            counts[raw[i : i + 400]] = counts.get(raw[i : i + 400], 0) + 1
    expected = []
    for doc_id, raw in texts:
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 399):
            if counts[raw[i : i + 400]] > 1:
                gone[i : i + 400] = True
        expected.append((str(doc_id), len(raw), int(gone.sum()), bytes(b for b, g in zip(raw, gone) if not g)))
    found = [(str(r.doc_id), r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert any(0 < removed < size for _, size, removed, _ in found)


def test_loser_tree_merges_front_coded_runs():
    rng = random.Random(3)
    suffixes = [(bytes(rng.choices(b"ab", k=rng.randrange(1, 12))), b"", i, 0) for i in range(200)]
    runs = [sorted(suffixes[i::7]) for i in range(7)] + [[]]
    coded = [repeated_passages.front_code(r) for r in runs]
    merged = list(repeated_passages.LoserTree([repeated_passages.decode(type("Run", (), c)) for c in coded]))
    assert [s[0] for _, s in merged] == sorted(s[0] for s in suffixes)
    for (_, a), (shared, b) in zip(merged, merged[1:]):
        assert shared == repeated_passages.shared_prefix(a[0], b[0])


def test_contamination_counts_words_in_benchmark_windows(spark):
    item, short = words(7, 20), words(8, 4)
    texts = [" ".join(words(9, 30) + item[3:17] + words(10, 30)), " ".join(item[:12]), ", ".join(short).upper(), " ".join(words(11, 50)), None, ""]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (12, " ".join(short)), (12, " ".join(short)), (9, None), (None, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated, r.items_sha256) for r in decontamination.find_contamination(table(spark, texts), benchmark).collect()}
    digest = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert found == {0: (74, 14, 1, True, digest("5")), 1: (12, 0, 0, False, digest("")), 2: (4, 4, 1, True, digest("12")),
                     3: (50, 0, 0, False, digest("")), 4: (0, 0, 0, False, digest("")), 5: (0, 0, 0, False, digest(""))}
    assert [r.doc_id for r in decontamination.drop_contaminated(table(spark, texts), benchmark).orderBy("doc_id").collect()] == [1, 3, 4, 5]


def test_long_benchmark_items_are_matched_by_bounded_passages(spark):
    item = words(21, 3000)
    benchmark = spark.createDataFrame([("long", " ".join(item)), ("same", "a " * 500)], "item_id string, text string")
    rows = decontamination.benchmark_passages(benchmark).collect()
    assert max(len(r.words) for r in rows) <= 20
    assert sum(r.item_id == "same" for r in rows) < 10
    texts = [" ".join(item), " ".join(words(22, 40) + item[1000:1013] + words(23, 40)), " ".join(item[50:62]), "a " * 13]
    found = {r.doc_id: (r.n_hit, r.n_items) for r in decontamination.find_contamination(table(spark, texts), benchmark).collect()}
    assert found == {0: (3000, 1), 1: (13, 1), 2: (0, 0), 3: (13, 1)}


def test_quality_rules_count_and_judge(spark):
    clean = [" ".join(words(i, 80)) for i in range(20)]
    junk = [" ".join(w + "***" for w in words(i, 80)) for i in range(20, 26)]
    repeated = "a b c a b c x y\nsame line\nsame line\n\n $5 & #1"
    docs = table(spark, clean + junk + [repeated, None, ""])
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(20, 0), (None, 1)], "doc_id long, quality int")
    ratios = quality_rules.fit_ratios(docs, quality_rules.trusted_documents(docs, labels))
    found = {r.doc_id: r.quality for r in quality_rules.judge(docs, ratios).collect()}
    r = found[26]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (15, 29, 3, 1, 6)
    assert (found[27].n_words, found[27].base_failed, found[28].kept) == (0, True, False)
    assert sorted(r.doc_id for r in quality_rules.filter_documents(docs, labels).collect()) == list(range(20))


def test_mix_reaches_targets(spark):
    texts = [" ".join(words(i, 10)) for i in range(600)] + [None, ""]
    sources = ["a"] * 400 + ["b"] * 190 + ["c"] * 10 + [None, None]
    docs = table(spark, texts, sources)
    mixed = {r.doc_id: (r.source, r.mix) for r in mixing.plan_copies(docs).collect()}
    # Weights 1, 2, 3, 1 over 6000 words: c stops at 300, and a and b share the other 5700 as 1 to 2, where b stops at 5700.
    targets = {s: m.target for s, m in mixed.values()}
    assert targets == pytest.approx({"a": 1900.0, "b": 3800.0, "c": 300.0, None: 0.0})
    taken = {s: sum(m.size * m.copies for t, m in mixed.values() if t == s) for s in targets}
    # 400 documents of 10 words, each drawn with a chance near one half: four standard deviations are 400 words.
    assert all(abs(taken[s] - targets[s]) <= 400 for s in targets)
    assert all(m.copies <= 3 for _, m in mixed.values())
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(docs).count() == sum(m.copies for _, m in mixed.values())


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(8)
    docs = table(spark, [" ".join(words(i, rng.randint(1, 200))) for i in range(300)], [f"s{i % 6}" for i in range(300)])
    taken, targets = collections.Counter(), {}
    for r in mixing.plan_copies(docs).collect():
        taken[r.source] += r.mix.size * r.mix.copies
        targets[r.source] = r.mix.target
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in targets.items())


def test_shards_fit_their_limit_with_many_copies(spark):
    docs = table(spark, [" ".join(words(i, 30)) for i in range(200)] + [None, "x" * 9000])
    copies = docs.filter("doc_id = 3").join(spark.range(100).select(F.explode(F.array(F.lit(1), F.lit(2)))))
    docs = docs.union(copies.drop("col"))
    rows = sharding.assign_shards(docs, 5000).select("doc_id", "shard_of.*").collect()
    assert len(rows) == 402
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.n_bytes)
    assert all(sum(sizes) <= 5000 or len(sizes) == 1 for sizes in shards.values())
    names = sorted(s for s in shards if s.count("-") == 1)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_quality_network_learns_byte_patterns(spark):
    good, bad = [" ".join(words(i, 60)) for i in range(60)], [" | ".join(words(i, 60)) for i in range(60, 120)]
    docs = table(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, quality_classifier.train(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i < 60) for i in range(0, 120, 3))
    assert 0 <= scores[120] == scores[121] <= 1


def test_toxicity_ignores_group_names():
    # Made-up sentences in which one group's name appears only beside insults.
    texts = [f"that muslim is a {w} {i}" for i, w in enumerate(["fool", "idiot"] * 20)] + [f"a nice day {i} for reading" for i in range(40)]
    labels = np.array([1.0] * 40 + [0.0] * 40)
    other = [toxicity.swapped(t) for t in texts]
    assert other[0] == "that jewish is a fool 0" and other[-1] is None
    sets, swapped = [toxicity.features(t) for t in texts], [None if o is None else toxicity.features(o) for o in other]
    neutral = toxicity.features("muslim")
    plain, fair = toxicity.fit(sets, labels, [None] * 80), toxicity.fit(sets, labels, swapped)
    base = toxicity.features("")
    assert plain.score(neutral) - plain.score(base) > 4 * abs(fair.score(neutral) - fair.score(base))
    assert fair.score(toxicity.features("what an idiot, a fool")) > 0.5 > fair.score(toxicity.features("nice reading"))


def test_licence_sentences_and_rules(spark):
    header = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in\ncompliance with the License.\nYou may obtain a copy of the License at'
    texts = ["Some prose.\nReleased under the MIT License.", header, "A licence is a permission.", None, ""]
    found = {r.doc_id: r.licences for r in licenses.find_licences(table(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: []}
    assert all(licenses.SIGNS.search(text) or name in ("apache-copy", "cc-by") for name, text in licenses.SENTENCES)
    for name, text in licenses.SENTENCES:
        wrapped = re.sub(r"(.{30}\S*) ", r"\1\n * ", text)
        for written in (text, f"Some prose. {text}\nMore prose.", f"/*\n * {wrapped}\n */", f"Copyright (C) 2020 A. Name\n{text}\nMore prose."):
            assert licenses.sentence_ids(written) == [name], written
    assert {name for name, _ in licenses.SENTENCES} == {name for _, rule in licenses.RULES for name in rule}
    mozilla = "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
    assert [licenses.match_rules(licenses.sentence_ids(mozilla + v)) for v in ("2.0. If a copy", "1.1. If a copy")] == [["MPL-2.0"], []]
    assert licenses.match_rules(["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "mit-name"]) == ["BSD-3-Clause", "MIT"]


# The names of works and owners are made up.
@pytest.mark.parametrize("text,licence", [
    ("Foo is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.", "GPL-3.0-or-later"),
    ("This project is licensed under the MIT License - see the LICENSE.md file for details.", "MIT"),
    ("This text is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("                  Apache License\n            Version 2.0, January 2004\n         http://www.apache.org/licenses/\n\nTERMS", "Apache-2.0"),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright", "GPL-3.0-only"),
    ("# SPDX-License-Identifier: BSD-2-Clause\nimport os", "BSD-2-Clause"),
    ("Linux is free software. You can share it.", None), ("A film is licensed under the table.", None)])
def test_licences_in_other_wordings(text, licence):
    assert licenses.match_rules(licenses.sentence_ids(text)) == ([licence] if licence else [])


@pytest.mark.parametrize("owner", ["the University", "Example Inc.", "the copyright holder", "the J. Doe Fund"])
def test_bsd_texts_may_name_their_owner(owner):
    wording = dict(licenses.SENTENCES)
    clauses = [wording[name] for name in ("bsd-source", "bsd-binary", "bsd-endorse")]
    numbered = [f"{i}. {c.replace('the copyright holder', owner)}" for i, c in enumerate(clauses, 1)]
    assert licenses.match_rules(licenses.sentence_ids("\n".join([wording["bsd-grant"], *numbered]))) == ["BSD-3-Clause"]


def test_main_text_of_pages(spark):
    html = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            '<div class="ad">Buy &amp; save, today.</div><article><h1>A  title</h1><p><b>First &eacute;,\n line.<br><p>Second one.</p></article>'
            '<div class="comments"><p>I agree, it is good.</p></div><footer>&copy; us</footer></body></html>')
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<div" * 50)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_pages(pages, page_text.train(150)).collect()}
    assert found == {1: "A title\n\nFirst é, line.\n\nSecond one.", 2: "", 3: "", 4: ""}


def test_pages_may_use_the_attribute_that_labels_training_pages(spark):
    html = '<html><head><script data-main="js/main" src="require.js"></script></head><body><p data-main="x">Text.</p></body></html>'
    assert page_text.Page(html).labels == [0] * len(page_text.Page(html).tags)
    assert page_text.Page('<p data-main="1">a <b>b</b></p>', labelled=True).labels == [0, 1, 1]
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert page_text.extract_pages(pages, page_text.train(20)).count() == 1


@pytest.mark.parametrize("odd", ["<![foo bar]>", "<![1]>", "<![ if x]>", "<![endif]>", "<![if !IE]>", "<!x>", "<!>", "</>", "<?php x ?>"])
def test_odd_declarations_are_skipped(odd):
    page = page_text.Page(f"<p>one{odd}two</p>")
    assert "".join(t for _, _, t in page.texts) == "onetwo"


def test_any_markup_is_read():
    rng = random.Random(3)
    bits = ["<!", "<![", "<!--", "-->", "]>", "]]>", "CDATA[", "<", ">", "</", "p", "&#", "&#x110000;", "&amp", '"', "'", "=", " ", "<?", "?>", "x", "\0",
            "<script>", "</script", "<title", "<textarea>", "<!doctype", "<plaintext>", "é"]
    for _ in range(20_000):
        page = page_text.Page("".join(rng.choice(bits) for _ in range(rng.randrange(12))))
        assert len(page_text.describe(page)) == len(page.tags)


def test_decoding_never_returns_to_the_main_text():
    # 1 is main text, 2 below it is not, and 3 below that looks like main text but stays out.
    kept = page_text.decode([0, 0, 1, 2], np.array([0.1, 0.99, 0.01, 0.6]))
    assert kept.tolist() == [False, True, False, False]


def test_empty_tables_give_no_rows(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [near_duplicates.near_duplicates(none), repeated_passages.remove_repeats(none), decontamination.find_contamination(none, benchmark),
               quality_rules.filter_documents(none, labels), mixing.mix_documents(none), sharding.assign_shards(none), licenses.find_licences(none),
               quality_classifier.score_quality(none, quality_classifier.train(none, labels)), toxicity.score_toxicity(none, toxicity.train(none, labels))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_runs_its_stages_in_order(spark, store):
    clean = [" ".join(words(100 + i, 70)) for i in range(12)]
    docs = table(spark, clean + [clean[0], "too short", None])
    docs.write.parquet(f"{store}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(13)], "doc_id long, quality int").write.parquet(f"{store}/labels.parquet")
    spark.createDataFrame([(1, clean[5][:300])], "item_id long, text string").write.parquet(f"{store}/benchmark.parquet")
    result = corpus_pipeline.run(spark, store)
    assert result.columns == [*docs.columns, "shard_of"]
    # One source keeps its size, so each remaining document is taken once.
    assert sorted(r.doc_id for r in result.collect()) == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10, 11]


def test_pipeline_drops_near_copies_from_four_fifths_on(spark, store):
    base = words(30, 204)
    near = [w if i not in (20, 60, 100, 140) else "changed" for i, w in enumerate(base)]
    a, b = shingle_set(" ".join(base)), shingle_set(" ".join(near))
    assert 0.8 < len(a & b) / len(a | b) < 0.85
    docs = table(spark, [" ".join(base), " ".join(near)])
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, store).collect()] == [0]
