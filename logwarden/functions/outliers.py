"""Exact "above mean plus k standard deviations" test from integer sums.

For a group with n values, sum s and sum of squares q, a value x lies strictly
above ``mean + k * std_pop`` exactly when ``d = n*x - s > 0`` and
``d*d > k*k * (n*q - s*s)``.  Both sides are integers, so the test is evaluated
in DECIMAL(38, 0) and never suffers the rounding that flags exact ties with
doubles.  ``k*k`` is taken as a fraction p/q so that non-integer k stays exact.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def exact(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast(EXACT)


def above_sigma(x: Column, n: Column, s: Column, q: Column, sigmas: float) -> Column:
    """True when ``x`` is strictly above mean + ``sigmas`` population deviations."""
    ratio = Fraction(sigmas).limit_denominator(1_000_000) ** 2
    d = exact(n) * exact(x) - exact(s)
    spread = exact(n) * exact(q) - exact(s) * exact(s)
    lhs = d * d * F.lit(ratio.denominator).cast(EXACT)
    rhs = spread * F.lit(ratio.numerator).cast(EXACT)
    return (d > F.lit(0)) & (lhs > rhs)


def mean_of(n: Column, s: Column) -> Column:
    return s.cast("double") / n.cast("double")


def std_pop_of(n: Column, s: Column, q: Column) -> Column:
    spread = exact(n) * exact(q) - exact(s) * exact(s)
    return F.sqrt(F.greatest(spread, F.lit(0).cast(EXACT)).cast("double")) / n.cast("double")
