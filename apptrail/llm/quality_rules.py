"""Rule-based quality filter: word and repetition counts, and how target-like a text's n-grams are.

The verdict on a text compares two multinomials over hashed word n-grams, one counted over a
trusted set and one over the whole corpus. The mean log-likelihood ratio of a text's n-grams says
whether it reads like the trusted set; junk, whose n-grams the trusted set lacks, falls far below 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage
from apptrail.llm.common import once, small_side, split_words, with_maybe
from apptrail.sources.tables import read_table

BUCKETS = 10_000
# Clean texts stay above this even in a corpus of a thousand documents, where few of their words are common.
MIN_RATIO = -0.1
SYMBOLS = "#*$%&|<>"


def with_word_hashes(docs: DataFrame) -> DataFrame:
    """``docs`` with the words of each whole text, and the hash of every word."""
    return docs.withColumn("words", once(split_words(F.col("text")))).withColumn(
        "hashes", once(F.transform("words", lambda w: F.xxhash64(w))))


def window_hashes(hashes: Column, n: int) -> Column:
    """A hash for the ``n`` words that start at each word; the last ones are shorter."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, n)]))


def gram_counts(docs: DataFrame, buckets: int = BUCKETS) -> dict[int, int]:
    """How often each bucket of hashed words and word pairs occurs over all of ``docs``.

    Counts are summed before the shuffle, and at most ``buckets`` rows reach the caller.
    """
    hashes = F.col("hashes")
    grams = with_word_hashes(docs.select("text")).select(F.explode(F.concat(hashes, window_hashes(hashes, 2))).alias("gram"))
    counts = grams.groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket")).count()
    return {r["bucket"]: r["count"] for r in counts.collect()}


def fit_ratios(corpus: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """The log-likelihood ratio of each bucket, trusted set over corpus, with one added to every count.

    An empty trusted set says nothing about a text, so all its ratios are 0.
    """
    target = gram_counts(trusted, buckets)
    if not target:
        return [0.0] * buckets
    raw = gram_counts(corpus, buckets)
    base = math.log((sum(raw.values()) + buckets) / (sum(target.values()) + buckets))
    return [base + math.log((target.get(b, 0) + 1) / (raw.get(b, 0) + 1)) for b in range(buckets)]


def covered_words(windows: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Windows are sorted together with their positions, so equal ones are neighbours and a long text
    costs n log n steps.
    """
    def repeated(ordered):
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    positions = F.transform(F.array(ordered), repeated)[0]
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda acc, i: F.struct((i + 3).alias("end"), (acc["n"] + i + 3 - F.greatest(acc["end"], i)).alias("n"))
    return F.aggregate(positions, start, step, lambda acc: acc["n"])


def judge(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with a column ``quality``: counts over the whole text, ``base_failed``, the mean log
    ratio of its n-grams, and the verdict ``kept``.

    A text fails the base rules with fewer than 50 words, or if over half of its words lie in
    repeated three-word windows; null and blank texts have no words and fail. Every other text is kept
    if its mean ratio is at least ``min_ratio``. A text is judged by its own content alone, so copies
    and reruns get the same verdict.
    """
    text, words, hashes, windows = F.coalesce("text", F.lit("")), F.col("words"), F.col("hashes"), F.col("windows")
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # The array is a constant of the plan, with one weight for each bucket.
    weights = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    weight = lambda total, gram: total + F.get(weights, F.pmod(gram, F.lit(len(ratios))).cast("int"))
    n = F.size(words)
    counted = (
        with_word_hashes(docs)
        .withColumn("lines", once(lines))
        .withColumn("windows", once(F.slice(window_hashes(hashes, 3), 1, F.greatest(n - 2, F.lit(0)))))
        .withColumn("log_ratio", F.aggregate(window_hashes(hashes, 2), F.aggregate(hashes, F.lit(0.0), weight), weight) / F.greatest(2 * n, F.lit(1)))
        .withColumn("counts", once(F.struct(
            n.cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.octet_length(text) - F.octet_length(plain)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered_words(windows)).cast("long").alias("n_repeat_words"),
            F.col("log_ratio"))))
    )
    failed = (F.col("counts.n_words") < 50) | (100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdict = F.struct(*[F.col(f"counts.{c}") for c in names], failed.alias("base_failed"),
                       (~failed & (F.col("counts.log_ratio") >= min_ratio)).alias("kept"), F.col("counts.log_ratio"))
    return counted.withColumn("quality", verdict).select(*docs.columns, "quality")


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents labelled as good. A long list of ids is joined by a shuffle, to which only documents go
    whose id may be on it."""
    good = cut_lineage(labels.filter((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct())
    return with_maybe(docs, good, "doc_id").filter("maybe").drop("maybe").join(small_side(good), "doc_id", "left_semi")


def filter_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    text = docs.select("doc_id", "text")
    columns = docs.columns
    whole = docs.select(F.col("text"), F.struct(*columns).alias("row"))
    judged = judge(whole, fit_ratios(text, trusted_documents(text, labels)))
    return judged.filter("quality.kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document, trusting those that ``labels`` marks as good."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ratios = fit_ratios(docs, trusted_documents(docs, read_table(spark, root, "labels")))
    return judge(docs, ratios).select("doc_id", "quality.*")
