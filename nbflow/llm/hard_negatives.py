"""Hard negatives: rows of another label that are nearly as close as positives.

Closeness is the inner product of vectors in fixed-point numbers, so every
score is exact and does not depend on the order of a sum.

Vectors are searched by a vertical scan (BOND, de Vries et al. 2002). A block
of vectors is held by dimension. For each anchor its dimensions are read in
order of falling magnitude, and every candidate's partial score grows. The
smallest and largest value of each unread dimension bound what may still be
added. Candidates whose bounds rule them out leave the candidate bitmap, until
the scores of those that remain are exact.

The scan runs twice: for the positives of each anchor, and for the negatives
in the score windows that its positives open. In both, anchors and vectors are
cut into blocks of bounded size, and a task compares one block of each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nbflow.plans.common import fresh_dir, materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score in percent of its positive's.
LOWEST, HIGHEST = 50, 95

# Vector components in a block of candidates and of anchors, and the fewest
# blocks that candidates are cut into, so that small tables keep many tasks busy.
_BLOCK, _ANCHOR_BLOCK, _LEAST_BLOCKS = 4 << 20, 1 << 20, 24
# Dimensions read between two looks at the bounds.
_STEP = 8
_LONGEST = np.iinfo(np.int64)


def fixed_point(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, vector)`` with components ``floor(scale * x)``.

    Rows with a NULL label or vector, or a NULL or non-finite component, are
    left out. Of rows that share a ``vec_id``, the smallest by label, then by
    vector, counts. A component beyond 64 bits counts as the nearest long."""
    v = F.col("vector").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x * scale))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = usable.select("vec_id", F.struct("label", whole.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


class Block:
    """Vectors of one length, held by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort((ids, labels))
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Those of the rows ``rows`` that ``keep(least, most)`` never ruled
        out, and their exact scores. It gets bounds of the scores, and returns
        which candidates may still matter."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the dimensions from each place on may add at least and at most.
        rest_low, rest_high = (
            np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0))
        )
        scores = np.zeros(len(rows), self.columns.dtype)
        for at in range(0, len(order), _STEP):
            read = order[at : at + _STEP]
            scores = scores + anchor[read] @ self.columns[np.ix_(read, rows)]
            after = min(at + _STEP, len(order))
            alive = keep(scores + rest_low[after], scores + rest_high[after])
            if not alive.all():
                rows, scores = rows[alive], scores[alive]
        return rows, scores


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors, one row each."""
    lists = table.column("vector").combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    return table.column("vec_id").to_numpy(), table.column("label").to_numpy(), values


def _exact(a: np.ndarray, b: np.ndarray) -> type:
    """Doubles if every product of the vectors is exact in them, else Python's
    own whole numbers."""
    largest = [max(-int(x.min(initial=0)), int(x.max(initial=0))) for x in (a, b)]
    return np.float64 if largest[0] * largest[1] * max(a.shape[1], 1) < 1 << 53 else object


def _long(scores: list) -> pa.Array:
    """Scores as longs, those beyond 64 bits as the nearest one."""
    return pa.array([min(max(int(s), _LONGEST.min), _LONGEST.max) for s in scores], pa.int64())


def _meet(anchors: DataFrame, vectors: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Run ``compare(anchor rows, block, exact type)`` on every block of
    anchors with every block of vectors of the same length."""
    sizes = [t.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0] for t in (anchors, vectors)]
    parts, groups = max(_LEAST_BLOCKS, -(-sizes[1] // _BLOCK)), max(1, -(-sizes[0] // _ANCHOR_BLOCK))

    def dealt(rows: DataFrame, own: str, into: int, other: str, among: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(into)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(among - 1)))
        return rows.select("*", F.size("vector").alias("length"), place.alias(own), every.alias(other))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = [f.name for f in out]
        rows = []
        if left.num_rows and right.num_rows and len(right.column("vector")[0]):
            ids, labels, values = _arrays(right)
            anchor_values = _arrays(left)[2]
            kind = _exact(anchor_values, values)
            block = Block(ids, labels, values.astype(kind))
            others = left.drop_columns(["vector"]).to_pylist()
            for anchor, vector in zip(others, anchor_values.astype(kind)):
                rows += compare(anchor, vector, block)
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.table([_long(c) if n.endswith("score") else pa.array(c, pa.int64()) for n, c in zip(names, columns)], names)

    out = anchors.sparkSession.createDataFrame([], schema).schema
    keys = ["length", "part", "group"]
    left = dealt(anchors, "group", groups, "part", parts).groupBy(*keys)
    return left.cogroup(dealt(vectors, "part", parts, "group", groups).groupBy(*keys)).applyInArrow(run, schema)


def _ranked(rows: DataFrame, by: list[str], score: str, found: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), found)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_positives(anchors: DataFrame, vectors: DataFrame, k: int = POSITIVES) -> DataFrame:
    """``(anchor_id, positive_id, positive_score, rank)``: for each anchor the
    k other rows of its label with the highest scores, ties by smaller id."""

    def compare(anchor: dict, vector: np.ndarray, block: Block) -> list[tuple]:
        a, b = np.searchsorted(block.labels, [anchor["label"], anchor["label"] + 1])
        rows = np.arange(a, b)
        rows = rows[block.ids[rows] != anchor["vec_id"]]
        # Out once k others are certain to score higher.
        keep = lambda least, most: most >= (np.partition(least, -k)[-k] if len(least) > k else most)
        rows, scores = block.scan(vector, rows, keep)
        best = best_first(block.ids[rows], scores, k)
        return [(anchor["vec_id"], i, s) for i, s in zip(block.ids[rows[best]].tolist(), scores[best].tolist())]

    found = _meet(anchors, vectors, compare, "anchor_id long, positive_id long, positive_score long")
    return _ranked(found, ["anchor_id"], "positive_score", "positive_id", k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    scale: int = SCALE,
    work: str | None = None,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``: for each anchor and each of its positives, the rows of
    other labels that score highest among those with ``lowest`` to ``highest``
    percent of the positive's score; ties go to the smaller id.

    ``vectors`` has ``vec_id`` and whole-number ``label`` columns and a list
    column ``vector``; ``is_anchor`` picks the anchors by ``vec_id`` or
    ``label``. ``fixed_point`` says which rows take part and how repeated ids
    count. Vectors only meet others of their own length. A positive with a
    negative score has no negatives, as its window is empty."""
    work = work or fresh_dir(vectors.sparkSession, "hard_negatives")
    rows = materialize(fixed_point(vectors, scale), f"{work}/vectors")
    anchors = materialize(rows.where(is_anchor), f"{work}/anchors")
    found = materialize(nearest_positives(anchors, rows, positives), f"{work}/positives")
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives")
    )

    def compare(anchor: dict, vector: np.ndarray, block: Block) -> list[tuple]:
        scored = [(p["positive_id"], p["positive_score"]) for p in anchor["positives"]]
        bounds = {s: (-(-lowest * s // 100), highest * s // 100) for _, s in scored}
        bounds = {s: w for s, w in bounds.items() if w[0] <= w[1]}
        if not bounds:
            return []

        def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            reached = np.zeros(len(least), bool)
            for low, high in bounds.values():
                reached |= (most >= low) & (least <= high)
            return reached

        a, b = np.searchsorted(block.labels, [anchor["label"], anchor["label"] + 1])
        rows, scores = block.scan(vector, np.concatenate((np.arange(a), np.arange(b, len(block.ids)))), keep)
        out = []
        for positive, score in scored:
            if score in bounds:
                low, high = bounds[score]
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                best = inside[best_first(block.ids[rows[inside]], scores[inside], negatives)]
                ids = block.ids[rows[best]].tolist()
                out += [(anchor["vec_id"], positive, i, score, s) for i, s in zip(ids, scores[best].tolist())]
        return out

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    near = _meet(anchors.join(windows, "vec_id"), rows, compare, schema)
    return _ranked(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
