"""Slope One rating prediction over article reads.

A reader's rating of an article is how often they opened it, capped at 5. The model is the table
of item pairs ``(i, j)`` rated by a common user, with ``freq`` (common users) and ``dev`` (mean of
``r_i - r_j``). Building it pairs every two ratings of a user, so a user with ``n`` ratings costs
``n^2``. To keep a heavy reader out of a single task, a user's ratings are cut into blocks of at
most ``block`` items and the self-join runs per (user, left block, right block): each task
then handles at most ``block^2`` pairs, and each pair still meets exactly once. Sums and counts are
aggregated with partial aggregation and divided last.

There are nearly as many predictions as readers times articles, once most readers share an article. So the guesses that a
prediction is the mean of are never shuffled: readers are dealt to blocks, the model is copied to each of them in parts of
bounded size, and what a part says about a reader's unrated articles is summed up where they meet (``functions.picks``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage
from apptrail.functions.matching import split_join
from apptrail.functions.picks import contains, in_blocks, items_then_users, listed, lists, portions, ranges
from apptrail.functions.timecols import ntz

MAX_RATING = 5


def article_ratings(item_reads: DataFrame, max_rating: int = MAX_RATING) -> DataFrame:
    """``(user_id, item_id, rating)`` with rating = reads of that article, capped."""
    return (
        item_reads.filter(F.col("kind") == "article")
        .groupBy("user_id", "item_id")
        .agg(F.count(F.lit(1)).alias("_reads"))
        .select("user_id", "item_id", F.least(F.col("_reads"), F.lit(max_rating)).cast("double").alias("rating"))
    )


def slope_one_deviations(ratings: DataFrame, block: int = 1000) -> DataFrame:
    """Every ordered item pair (including ``i = j``) with a common rater: ``freq`` and ``dev``."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.ceil(F.col("_n") / F.lit(block)).cast("int")
    placed = ratings.join(per_user, "user_id").select(
        "user_id", "item_id", "rating", blocks.alias("_k"),
        F.pmod(F.xxhash64("item_id"), blocks).cast("int").alias("_blk"),
    )
    left = placed.select(
        "user_id", F.col("item_id").alias("item_i"), F.col("rating").alias("r_i"),
        F.col("_blk").alias("_a"), F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_b"),
    )
    right = placed.select(
        "user_id", F.col("item_id").alias("item_j"), F.col("rating").alias("r_j"),
        F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_a"), F.col("_blk").alias("_b"),
    )
    pairs = left.join(right, ["user_id", "_a", "_b"])
    return (
        pairs.groupBy("item_i", "item_j")
        .agg(F.count(F.lit(1)).alias("freq"), F.sum(F.col("r_i") - F.col("r_j")).alias("_dev_sum"))
        .select("item_i", "item_j", "freq", (F.col("_dev_sum") / F.col("freq")).alias("dev"))
    )


def _candidates(ratings: DataFrame, deviations: DataFrame, most: int = 100_000) -> DataFrame:
    """``(user_id, item_id, dev + rating, freq)`` for every item paired with one the user rated: the guesses behind a prediction."""
    rated = ratings.select("user_id", F.col("item_id").alias("item_j"), F.col("rating").alias("r_j"))
    return split_join(rated, deviations, "item_j", "user_id", most).select(
        "user_id", F.col("item_i").alias("item_id"), (F.col("dev") + F.col("r_j")).alias("_guess"), "freq"
    )


def _known(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id", "item_id", F.col("rating").alias("prediction"), F.lit(True).alias("known"))


def _predict(batches: Iterator[pa.RecordBatch], weighted: bool) -> Iterator[pa.RecordBatch]:
    """Predictions of the unrated articles of one part for the users of one block."""
    tables = items_then_users(batches)
    pairs = next(tables, None)
    if pairs is None:
        return
    pairs = pairs.select(["item_i", "item_j", "freq", "dev"]).sort_by([("item_j", "ascending"), ("item_i", "ascending")])
    item_i, item_j, freq, dev = (c.to_numpy() for c in pairs.columns)
    ids, number = np.unique(item_i, return_inverse=True)
    weight = freq.astype(np.float64) if weighted else np.ones(len(freq))
    for users in tables:
        rated, owner = lists(users, "rated")
        items, ratings = rated.field("item_id").to_numpy(), rated.field("rating").to_numpy()
        start = np.searchsorted(item_j, items, "left")
        counts = np.searchsorted(item_j, items, "right") - start
        place = np.minimum(np.searchsorted(ids, items), len(ids) - 1)
        known = np.sort((owner * len(ids) + place)[ids[place] == items])
        for a, b in portions(np.bincount(owner, counts, len(users)).astype(np.int64)):
            low, high = np.searchsorted(owner, [a, b])
            if not counts[low:high].any():
                continue
            at, times = ranges(start[low:high], counts[low:high]), counts[low:high]
            key = np.repeat(owner[low:high], times) * len(ids) + number[at]
            # A user's articles come as a few sorted runs, which a stable sort only has to merge.
            order = np.argsort(key, kind="stable")
            key, share = key[order], weight[at][order]
            guess = (dev[at] + np.repeat(ratings[low:high], times))[order]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            value, key = np.add.reduceat(guess * share, first) / np.add.reduceat(share, first), key[first]
            new = ~contains(known, key)
            value, key = value[new], key[new]
            yield listed(users, a, b, key, len(ids), pa.StructArray.from_arrays([pa.array(ids[key % len(ids)]), pa.array(value)], ["item_id", "prediction"]))


def _predictions(ratings: DataFrame, deviations: DataFrame, weighted: bool, most: int) -> DataFrame:
    """Known ratings, and a prediction for every other item paired with one that the user rated."""
    deviations = cut_lineage(deviations)
    users = ratings.groupBy("user_id").agg(F.collect_list(F.struct("item_id", "rating")).alias("rated"))
    predicted = in_blocks(users, deviations, "user_id", "item_i", most).mapInArrow(
        partial(_predict, weighted=weighted), "user_id string, found array<struct<item_id: bigint, prediction: double>>")
    return _known(ratings).unionByName(predicted.select("user_id", F.inline("found")).withColumn("known", F.lit(False)))


def slope_one_weighted(ratings: DataFrame, deviations: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Known ratings as they are; other items predicted as the ``freq``-weighted mean of
    ``dev_ij + r_uj`` over the user's rated items ``j``."""
    return _predictions(ratings, deviations, True, most)


def slope_one_unweighted(ratings: DataFrame, deviations: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Known ratings as they are; other items predicted as the plain mean of ``dev_ij + r_uj``."""
    return _predictions(ratings, deviations, False, most)


def slope_one_backtest(item_reads: DataFrame, cutoff) -> DataFrame:
    """How well ratings before ``cutoff`` predict the later ones, by both variants and by the article's mean rating.

    Only ratings that are tested get a prediction: each is joined with the earlier ratings of its reader and the
    deviations of those pairs of articles. ``mae`` and ``rmse`` cover the ratings that all three methods predict.
    """
    before = F.col("read_at") < ntz(cutoff)
    known = cut_lineage(article_ratings(item_reads.filter(before)))
    later = article_ratings(item_reads.filter(~before))
    tested = cut_lineage(later.join(known, ["user_id", "item_id"], "left_anti"))

    rated = known.select("user_id", F.col("item_id").alias("item_j"), F.col("rating").alias("r_j"))
    pairs = split_join(tested.select("user_id", F.col("item_id").alias("item_i")), rated, "user_id", "item_i")
    guess = F.col("dev") + F.col("r_j")
    guesses = pairs.join(slope_one_deviations(known), ["item_i", "item_j"]).groupBy("user_id", F.col("item_i").alias("item_id")).agg(
        (F.sum(guess * F.col("freq")) / F.sum("freq")).alias("weighted"), F.avg(guess).alias("unweighted"))
    means = known.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    judged = tested.join(guesses, ["user_id", "item_id"], "left").join(means, "item_id", "left")

    methods = ("weighted", "unweighted", "item_mean")
    by_all = F.greatest(*[F.col(m).isNull() for m in methods]) == F.lit(False)
    miss = {m: F.when(by_all, F.col(m) - F.col("rating")) for m in methods}
    totals = judged.agg(F.count("*").alias("tested"), F.count_if(by_all).alias("compared"), *[
        F.struct(F.lit(m).alias("method"), F.count(m).alias("predicted"), F.avg(F.abs(miss[m])).alias("mae"),
                 F.sqrt(F.avg(miss[m] * miss[m])).alias("rmse")).alias(m) for m in methods])
    return totals.select("tested", "compared", F.explode(F.array(*methods)).alias("m")).select(
        "m.method", "tested", "m.predicted", "compared", "m.mae", "m.rmse")
