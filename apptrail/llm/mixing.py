"""Mixing document sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage
from apptrail.llm.common import small_side, split_words, text_key
from apptrail.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def source_rates(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: its size, the target it gets in the mix, and how often to repeat its documents.

    Sources in code point order (null last) take ``weights`` in turn and share the total size by
    them. No target exceeds ``max_repeats`` times its source; the excess goes to the other sources by
    weight. Filling the sources in order of capacity per weight settles this in one pass: a source is
    full if its share of what the fuller ones leave would exceed its capacity.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = per_source.withColumn("weight", F.get(cycle, (F.row_number().over(ordered) - 1) % len(weights)))
    capacity = F.col("source_size") * max_repeats
    fill = Window.orderBy(capacity / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(capacity).over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    filled = weighed.withColumn("level", level).withColumn("full", level * F.col("weight") >= capacity)
    # The first source that is not full sets the level for all that follow it.
    level = F.min(F.when(~F.col("full"), F.struct(capacity / F.col("weight"), F.col("level").alias("level")))).over(Window.partitionBy())
    target = F.when(F.col("full"), capacity).otherwise(level["level"] * F.col("weight")).cast("double")
    return filled.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def draw(seed: Column, key: Column) -> Column:
    """A number from 0 to below 1 for each seed and document key."""
    return F.pmod(F.xxhash64(seed, key), F.lit(1 << 52)) / float(1 << 52)


def best_seeds(sizes: DataFrame, rates: DataFrame, seed: int, tries: int) -> DataFrame:
    """``rates`` with the seed, out of ``tries``, whose extra copies bring each source closest to its target.

    One pass adds up the extra words of every seed, before the shuffle.
    """
    part = F.col("rate") - F.floor("rate")
    drawn = sizes.join(small_side(rates).select(F.col("source").alias("of"), "rate"), F.col("source").eqNullSafe(F.col("of")))
    sums = drawn.groupBy("source").agg(*[F.sum(F.when(draw(F.lit(seed + i), F.col("key")) < part, F.col("size")).otherwise(0)).alias(f"s{i}") for i in range(tries)])
    sums = sums.withColumnRenamed("source", "of")
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{i}") - wanted).alias("off"), F.lit(seed + i).alias("seed")) for i in range(tries)]))
    return rates.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").select(*rates.columns, F.coalesce(nearest["seed"], F.lit(seed)).alias("seed"))


def plan_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0, tries: int = 64) -> DataFrame:
    """``docs`` with a column ``mix``: size, source size, target, and the number of copies to take.

    A document is taken floor(rate) times, and once more with the rate's fraction as probability. The
    chance is drawn from a hash of a seed, the id and the text, so reruns and retried tasks agree
    and repeated rows share one draw. Few documents can miss their target by chance, so each source uses the best of
    ``tries`` seeds from ``seed`` on. Documents without words have size 0 and are
    taken at their source's rate like any other. Sizes are summed per source before the shuffle, and the rates are joined
    by broadcast only while they are few.
    """
    key = F.xxhash64("doc_id", text_key(F.col("text")))
    sizes = cut_lineage(docs.select("source", word_count(F.col("text")).alias("size"), key.alias("key")))
    rates = cut_lineage(source_rates(sizes, weights, max_repeats))
    rates = small_side(cut_lineage(best_seeds(sizes, rates, seed, tries)))
    rates = rates.select(F.struct("source", "source_size", "target", "rate", "seed").alias("rate_of"))
    joined = docs.join(rates, docs["source"].eqNullSafe(rates["rate_of"]["source"]), "left")
    rate = F.col("rate_of.rate")
    copies = F.floor(rate) + (draw(F.col("rate_of.seed"), key) < rate - F.floor(rate)).cast("long")
    return joined.withColumn("mix", F.struct(
        word_count(F.col("text")).alias("size"), F.col("rate_of.source_size").alias("source_size"),
        F.col("rate_of.target").alias("target"), copies.alias("copies"))).drop("rate_of")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as planned, with its columns unchanged."""
    planned = plan_copies(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row")), **options)
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return plan_copies(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
