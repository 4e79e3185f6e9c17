"""Metric expressions with the classifier's NaN rules.

An undefined ratio (0/0) is NaN, not NULL, so that a macro average over a
class with an undefined metric is NaN too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan() -> Column:
    """A double NaN literal."""
    return F.lit(float("nan"))


def nan_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NaN when den is 0 (or either side is NaN)."""
    return F.when(den == 0, nan()).otherwise(num.cast("double") / den.cast("double"))


def f1_score(precision: Column, recall: Column) -> Column:
    """2PR / (P + R); NaN when P + R is 0 or either is NaN."""
    s = precision + recall
    return F.when(F.isnan(s) | (s == 0), nan()).otherwise(2.0 * precision * recall / s)
