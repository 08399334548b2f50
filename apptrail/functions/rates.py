"""Exact rounding of count ratios.

Rates are rounded half-up to two decimals from the exact fraction:
``round_half_up(n / d) = floor((200 n + d) / (2 d)) / 100``. Rounding the binary double instead
would turn 29/200 into 0.14; this gives 0.15. Numerator and denominator are counts, so the quotient
of the two integers is exact in double precision and ``floor`` never lands on the wrong side.
A zero or NULL denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_rate(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    n = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("long")
    d = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("long")
    scale = 10 ** places
    units = F.floor((F.lit(2 * scale) * n + d) / (F.lit(2) * d))
    return F.when(d != 0, units / F.lit(float(scale))).cast("double")
