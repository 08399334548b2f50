"""Neighbouring rows in per-key ordered sequences, without sending a hot key to one task.

``lead``/``lag`` over ``Window.partitionBy(key)`` puts every row of a key into one task; one
monitoring account holding a tenth of the page log would then serialise the whole stage. Here the
window is partitioned by ``(key, bucket)``, where ``bucket`` is a coarse value that never decreases
along the order (an hour of the entry time, say). Inside a bucket, ``lead``/``lag`` give the
neighbour directly. Only a bucket's first and last rows can need the neighbouring bucket: those
edge rows (at most two per non-empty bucket, so a few per hour even for the hottest key) are
windowed again per key, ordered by bucket and position, which links each bucket's last row to the
next bucket's first. The two parts are combined with a union of the same windowed rows, so the
input is scanned and shuffled once. The result is exact: it equals a plain per-key ``lead``/``lag``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    carry: Sequence[str],
    direction: str = "next",
    prefix: str | None = None,
) -> DataFrame:
    """Add ``<prefix><c>`` for every ``c`` in ``carry``: its value in the next (or previous) row of
    the same key, and ``<prefix>exists`` telling whether such a row exists.

    ``bucket`` must be non-decreasing along ``order`` within a key and never NULL.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    prefix = prefix if prefix is not None else ("next_" if direction == "next" else "prev_")
    shift = F.lead if direction == "next" else F.lag
    key = list(key)
    in_bucket = Window.partitionBy(*key, "_bucket").orderBy(*order)
    staged = df.withColumn("_bucket", bucket).select(
        "*",
        F.row_number().over(in_bucket).alias("_pos"),
        *[shift(F.col(c)).over(in_bucket).alias(f"_in_{c}") for c in carry],
        F.lag(F.lit(True)).over(in_bucket).isNull().alias("_first"),
        F.lead(F.lit(True)).over(in_bucket).isNull().alias("_last"),
    )
    edge = "_last" if direction == "next" else "_first"
    inner = staged.filter(~F.col(edge)).select(
        *df.columns,
        *[F.col(f"_in_{c}").alias(f"{prefix}{c}") for c in carry],
        F.lit(True).alias(f"{prefix}exists"),
    )
    across = Window.partitionBy(*key).orderBy("_bucket", "_pos")
    bounds = staged.filter(F.col("_first") | F.col("_last")).select(
        "*",
        *[shift(F.col(c)).over(across).alias(f"_x_{c}") for c in carry],
        shift(F.lit(True)).over(across).isNotNull().alias("_x_exists"),
    )
    linked = bounds.filter(F.col(edge)).select(
        *df.columns,
        *[F.col(f"_x_{c}").alias(f"{prefix}{c}") for c in carry],
        F.col("_x_exists").alias(f"{prefix}exists"),
    )
    return inner.unionByName(linked)
