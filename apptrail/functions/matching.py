"""Matching and pairing written as equi-joins: short tags against item text, and all-pairs
products (``all_pairs``) spread over hashed blocks.

"Tag ``t`` occurs in text ``s``" has no equality key, and a join on ``contains`` would be planned as
a nested loop over every (tag, item) pair. Instead every item text is cut into its substrings of
the lengths that occur among the tags (looked up by a semi-join with the distinct tag lengths, so
nothing is collected), and those substrings are equi-joined with the distinct tags. The work is
linear in the number of items times their text length; it does not depend on how many tags there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = 16


def substring_matches(items: DataFrame, id_col: str, text_col: str, tags: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Pairs ``(id_col, tag_col)`` where the tag is a case-sensitive substring of the item text.

    NULL or empty texts and empty tags match nothing.
    """
    distinct_tags = tags.select(F.col(tag_col).alias("_tag")).filter(F.length("_tag") > 0).distinct()
    lengths = distinct_tags.select(F.length("_tag").alias("_len")).distinct()
    text = F.col(text_col)
    starts = (
        items.filter(text.isNotNull() & (F.length(text) > 0))
        .select(F.col(id_col), text.alias("_text"), F.explode(F.sequence(F.lit(1), F.length(text))).alias("_len"))
        .join(lengths, "_len", "left_semi")
        .select(id_col, "_text", "_len", F.explode(F.sequence(F.lit(1), F.length("_text") - F.col("_len") + 1)).alias("_start"))
    )
    pieces = starts.select(id_col, F.substring(F.col("_text"), F.col("_start"), F.col("_len")).alias("_tag")).distinct()
    return pieces.join(distinct_tags, "_tag").select(id_col, F.col("_tag").alias(tag_col))


def spread_join(left: DataFrame, right: DataFrame, on: str, by: str, blocks: int = SPREAD) -> DataFrame:
    """``left.join(right, on)``, with the left rows of each key dealt to ``blocks`` join keys by the hash of
    ``by``. The right rows are copied to every block, so a key that most left rows share is joined by many tasks."""
    dealt = left.withColumn("_block", F.pmod(F.xxhash64(by), F.lit(blocks)).cast("int"))
    copied = right.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return dealt.join(copied, [on, "_block"]).drop("_block")


def _aligned(level: Column, index: Column) -> Column:
    """The number of an aligned range: the ``index``-th of those that are two to the power of ``level`` days long."""
    return level.cast("bigint") * (1 << 32) + index


def _by_level(rows: DataFrame, lowest: int, last: Column) -> DataFrame:
    return rows.withColumn("_level", F.explode(F.sequence(F.lit(lowest), F.ceil(F.log2(last + 1)).cast("int"))))


def until_ranges(rows: DataFrame, day: Column, last: Column) -> DataFrame:
    """Copy each row to the aligned ranges that together hold the days from ``day`` to ``last``, counted from 0, once each.

    There is at most one range of each length, so a long span takes no more than some ten copies.
    """
    right = F.call_function("shiftright", day, F.col("_level")) + 1
    fits = (right % 2 == 1) & (F.call_function("shiftleft", right, F.col("_level")) <= last)
    own = F.when(day <= last, _aligned(F.lit(0), day))
    spread = _by_level(rows, -1, last).withColumn("_range", F.when(F.col("_level") < 0, own).when(fits, _aligned(F.col("_level"), right)))
    return spread.filter(F.col("_range").isNotNull()).drop("_level")


def later_join(left: DataFrame, right: DataFrame, left_day: str, right_day: str, by: str) -> DataFrame:
    """Pairs whose ``right_day`` is the ``left_day`` or later, each once.

    The open span of a left row is cut into a logarithmic number of aligned ranges, and a right row is filed under every range
    that holds its day. One of them is common, which makes this an equi-join.
    """
    first, end = left.agg(F.min(left_day)).scalar(), right.agg(F.max(right_day)).scalar()
    last, number = F.datediff(end, first), lambda day: F.datediff(F.col(day), first)
    filed = _by_level(right.filter(number(right_day) >= 0), 0, last).withColumn(
        "_range", _aligned(F.col("_level"), F.call_function("shiftright", number(right_day), F.col("_level")))).drop("_level")
    return spread_join(until_ranges(left, number(left_day), last), filed, "_range", by).drop("_range")


def split_join(left: DataFrame, right: DataFrame, on: str, by: str, most: int = 100_000, max_heavy: int = 10_000) -> DataFrame:
    """``left.join(right, on)`` with only the heavy keys split: those with more than ``most`` left rows.

    The left rows of a heavy key are dealt to several join keys by the hash of ``by``, as many as its rows call for, and the key's
    right rows are copied to each. Other keys are joined as they are, without copies. The heavy keys are looked up in a
    broadcast table of less than ``max_heavy`` rows, since a key must also hold more than that fraction of all left rows to be split.
    """
    total = left.agg(F.count(F.lit(1))).scalar()
    heavy = left.groupBy(on).agg(F.count(F.lit(1)).alias("_n")).filter((F.col("_n") > most) & (F.col("_n") * max_heavy > total))
    heavy = F.broadcast(heavy.select(on, F.ceil(F.col("_n") / most).cast("int").alias("_blocks")))
    blocks = F.coalesce(F.col("_blocks"), F.lit(1))
    dealt = left.join(heavy, on, "left").withColumn("_block", F.pmod(F.xxhash64(by), blocks).cast("int")).drop("_blocks")
    copied = right.join(heavy, on, "left").withColumn("_block", F.explode(F.sequence(F.lit(0), blocks - 1))).drop("_blocks")
    return dealt.join(copied, [on, "_block"]).drop("_block")


def all_pairs(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
              left_blocks: int | None = None, right_blocks: int | None = None) -> DataFrame:
    """Every (left row, right row) pair, produced by an equi-join on block numbers.

    Left rows are hashed into ``left_blocks`` blocks by ``left_id`` and copied to each of the
    ``right_blocks`` right blocks, and right rows the other way round; each pair then meets in
    exactly one ``(left block, right block)`` join key. The product is spread over
    ``left_blocks * right_blocks`` tasks instead of landing in one, and the plan stays an ordinary
    hash join that AQE can resize or split. By default there are at least as many keys as shuffle partitions.
    """
    side = math.ceil(math.sqrt(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    left_blocks, right_blocks = left_blocks or side, right_blocks or side
    lb = left.select(
        "*",
        F.pmod(F.xxhash64(F.col(left_id)), F.lit(left_blocks)).cast("int").alias("_lb"),
        F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1))).alias("_rb"),
    )
    rb = right.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1))).alias("_lb"),
        F.pmod(F.xxhash64(F.col(right_id)), F.lit(right_blocks)).cast("int").alias("_rb"),
    )
    return lb.join(rb, ["_lb", "_rb"]).drop("_lb", "_rb")
