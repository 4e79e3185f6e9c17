"""Is a change of F1 real? Bootstrap intervals for two sets of predictions.

Documents with the same true label and the same two predictions are alike to
every F1. So the documents are counted once by these three labels, and each
draw is a multinomial sample of the counts: the same as drawing as many
documents with replacement, at a cost that does not grow with the documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 2000
# The draws are made in so many tasks for each comparison.
_TASKS = 8


def _f1(draws: np.ndarray, label: np.ndarray, predicted: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Micro and macro F1 of each draw, a column of ``draws``. An undefined F1
    counts as 0; classes that a draw does not hold do not count."""
    hits, sizes = np.zeros((2, classes, draws.shape[1]))
    right = label == predicted
    np.add.at(hits, label[right], draws[right])
    np.add.at(sizes, label, draws)
    np.add.at(sizes, predicted, draws)
    there = sizes > 0
    each = 2 * hits / np.where(there, sizes, 1)
    return hits.sum(axis=0) / draws.sum(axis=0), each.sum(axis=0) / there.sum(axis=0)


def f1_change_intervals(
    documents: DataFrame, by: tuple[str, ...], draws: int = DRAWS, seed: int = 0, percent: float = 95
) -> DataFrame:
    """``(by..., scope, f1_a, f1_b, lower, upper)`` for each group of documents
    with a ``label`` and two predictions, ``predicted_a`` and ``predicted_b``.

    ``scope`` is 'micro' or 'macro'. ``lower`` and ``upper`` enclose the middle
    ``percent`` of the change f1_b - f1_a over all draws. They depend on the
    seed and the documents alone, not on their order or partitions. One task
    holds the distinct triples of labels of a group."""
    labels = ["label", "predicted_a", "predicted_b"]
    alike = documents.groupBy(*by, *labels).agg(F.count(F.lit(1)).alias("n"))
    dealt = alike.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(_TASKS - 1))))
    per_task = -(-draws // _TASKS)

    def draw(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(labels)
        codes, names = pd.factorize(pd.concat([rows[c] for c in labels]), sort=True)
        label, a, b = codes.reshape(3, -1)
        counts = rows["n"].to_numpy()
        random = np.random.default_rng([seed, zlib.crc32(repr(key).encode())])
        drawn = random.multinomial(counts.sum(), counts / counts.sum(), size=per_task).T
        # The first column is no draw but the documents themselves.
        drawn = np.column_stack([counts, drawn])
        scores = zip(("micro", "macro"), _f1(drawn, label, a, len(names)), _f1(drawn, label, b, len(names)))
        found = [(*key[:-1], scope, x[0], y[0], (y - x)[1:]) for scope, x, y in scores]
        return pd.DataFrame(found, columns=[*by, "scope", "f1_a", "f1_b", "changes"])

    kinds = dict(documents.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in by) + ", scope string, f1_a double, f1_b double, changes array<double>"
    drawn = dealt.groupBy(*by, "task").applyInPandas(draw, schema)
    changes = F.array_sort(F.flatten(F.collect_list("changes")))
    all_draws = drawn.groupBy(*by, "scope").agg(
        F.first("f1_a").alias("f1_a"), F.first("f1_b").alias("f1_b"), changes.alias("changes")
    )
    tail = round(per_task * _TASKS * (100 - percent) / 200)
    return all_draws.select(
        *by,
        "scope",
        "f1_a",
        "f1_b",
        F.element_at("changes", max(tail, 1)).alias("lower"),
        F.element_at("changes", -max(tail, 1)).alias("upper"),
    )
