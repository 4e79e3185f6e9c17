"""Frequent tokens in one pass and bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(occurrences: DataFrame, support: float = 0.0075, tracked: int = 20_000) -> DataFrame:
    """``(label, token, approx_n)`` for tokens whose estimated share of the
    label's occurrences is at least ``support``.

    Spark's frequent-items sketch follows ``tracked`` tokens per label; its
    error is a few occurrences in ``tracked``."""
    most = 2 * math.ceil(1 / support)
    found = occurrences.groupBy("label").agg(
        F.expr(f"approx_top_k(token, {most}, {max(tracked, most)})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    return (
        found.select("label", "total", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.lit(support) * F.col("total"))
        .select("label", F.col("t.item").alias("token"), F.col("t.count").cast("double").alias("approx_n"))
    )
