"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions at random, shifted, and put in the
order of a Hilbert curve, on which near points tend to lie near each other.
What one curve separates another, with its own projection and shift, keeps
together. Each curve is cut into ranges of equally many vectors. A query
looks through its own range and the two beside it on every curve; the finds
of all curves are merged, and every distance is exact. A query that finds too
few is compared with all vectors.

Recall depends on ``curves`` and on the window, about 3 / ``ranges`` of all
vectors on each curve. The defaults suit vectors without any structure, the
hardest case; for clustered ones far more ranges do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nbflow.plans.common import fresh_dir, materialize
from nbflow.sources.tables import read_table

NEIGHBOURS = 10
CURVES = 10
RANGES = 12
DIMENSIONS = 4
BITS = 8
# Vectors of a range that one task holds, on average.
TASK_VECTORS = 20_000
# Vectors compared with a query at once.
_BLOCK = 2_000


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer cells (n, d), d * bits <= 62.

    Skilling's method (2004): undo the rotations of each level from the
    coarsest to the finest, then Gray-decode and interleave the bits."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            is_set = (axis >> level) & 1 == 1
            swap = np.where(is_set, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(is_set, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def curve_keys(vectors: np.ndarray, curves: int, seed: int) -> np.ndarray:
    """Keys (n, curves) of vectors of any common length.

    The length of a vector decides its cell only through its direction and a
    squashed norm, so no scan for the extent of the data is needed."""
    rng = np.random.default_rng(seed)
    size = vectors.shape[1]
    dims = min(DIMENSIONS, size)
    keys = np.empty((len(vectors), curves), np.int64)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = vectors / norms * np.sqrt(size) * (2 * norms / (1 + norms))
    for c in range(curves):
        axes, _ = np.linalg.qr(rng.normal(size=(size, dims)))
        place = (np.clip(spread @ axes, -4, 4) + 4) / 16 + rng.uniform(0, 0.5, dims)
        cells = np.clip((place * (1 << BITS)).astype(np.int64), 0, (1 << BITS) - 1)
        keys[:, c] = hilbert_key(cells, BITS)
    return keys


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` with double components, without vectors that are
    NULL, empty or zero or have a NULL or non-finite component."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    return known.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    curves: int = CURVES,
    ranges: int = RANGES,
    seed: int = 0,
    work: str | None = None,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the k nearest
    vectors found, by Euclidean distance, then by smaller id.

    Both tables have ``vec_id`` and ``vector``; a query never finds its own
    id. Vectors that ``usable_vectors`` leaves out take no part, and queries
    only meet vectors of their own length. Fewer rows than k come back only if
    there are fewer vectors."""
    work = work or fresh_dir(vectors.sparkSession, "neighbours")
    # Of equal vectors only the k + 1 smallest ids can be among k neighbours.
    order = Window.partitionBy("vector").orderBy("vec_id")
    few = usable_vectors(vectors).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    rows = few.select("vec_id", "vector", F.lit(False).alias("is_query")).unionByName(
        usable_vectors(queries).withColumn("is_query", F.lit(True))
    )

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            keys: list = [None] * batch.num_rows
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                same = lists.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size)
                for i, row in zip(at.tolist(), curve_keys(same, curves, seed).tolist()):
                    keys[i] = row
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(keys, pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"]
            )

    schema = "vec_id long, vector array<double>, is_query boolean, keys array<long>"
    stored = materialize(rows.mapInArrow(keyed, schema), f"{work}/keys")
    # Range bounds: quantiles of each curve's keys, ranges - 1 numbers a curve.
    steps = [i / ranges for i in range(1, ranges)]
    bounds = stored.where(~F.col("is_query")).agg(
        *[F.percentile_approx(F.col("keys")[c], steps, 10_000).alias(f"c{c}") for c in range(curves)],
        F.count(F.lit(1)).alias("n"),
    ).first()
    # A range too large for one task is dealt to several; queries go to each.
    parts = -(-bounds["n"] // (ranges * TASK_VECTORS)) or 1
    part = F.when(F.col("is_query"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    )
    places = []
    for c in range(curves):
        # Equal bounds would leave empty ranges between neighbours.
        passed = [(F.col("keys")[c] > b).cast("int") for b in sorted(set(bounds[c] or []))]
        own = sum(passed, F.lit(0))
        near = F.array(own - 1, own, own + 1)
        places.append(F.transform(F.when(F.col("is_query"), near).otherwise(F.array(own)), lambda r: r + c * (ranges + 2)))
    ranged = stored.select(
        "vec_id", "vector", "is_query", part.alias("parts"), F.explode(F.flatten(F.array(*places))).alias("range")
    )
    placed = ranged.select("vec_id", "vector", "is_query", "range", F.explode("parts").alias("part"))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        asked = pdf["is_query"].to_numpy()
        sizes = pdf["vector"].map(len).to_numpy()
        ids = pdf["vec_id"].to_numpy()
        for size in np.unique(sizes[asked]):
            q, v = np.flatnonzero(asked & (sizes == size)), np.flatnonzero(~asked & (sizes == size))
            if not len(v):
                continue
            all_v = np.stack(pdf["vector"].to_numpy()[v])
            for i in q:
                gap = np.concatenate(
                    [((all_v[a : a + _BLOCK] - pdf["vector"].iat[i]) ** 2).sum(axis=1) for a in range(0, len(v), _BLOCK)]
                )
                other = np.flatnonzero(ids[v] != ids[i])
                # All within the k-th distance, so that ties are settled by id.
                if len(other) > k:
                    other = other[gap[other] <= np.partition(gap[other], k - 1)[k - 1]]
                best = other[np.lexsort((ids[v][other], gap[other]))][:k]
                found.append(pd.DataFrame({"query_id": ids[i], "vec_id": ids[v][best], "score": np.sqrt(gap[best])}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def ranked(placed: DataFrame) -> DataFrame:
        finds = placed.groupBy("range", "part").applyInPandas(search, "query_id long, vec_id long, score double").distinct()
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return finds.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = materialize(ranked(placed), f"{work}/found")
    full = found.where(F.col("rank") == k).select("query_id")
    short = stored.where("is_query").join(full, F.col("vec_id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    parts = -(-bounds["n"] // TASK_VECTORS) or 1
    every = F.sequence(F.lit(0), F.lit(parts - 1))
    one = F.array(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    rows = short.unionByName(stored.where(~F.col("is_query"))).select(
        "vec_id", "vector", "is_query", F.lit(0).alias("range"), F.explode(F.when(F.col("is_query"), every).otherwise(one)).alias("part")
    )
    return found.join(full, "query_id", "left_semi").unionByName(ranked(rows))


def neighbour_report(spark: SparkSession, warehouse: str, every: int = 100) -> DataFrame:
    """Neighbours of each vector of the ``embeddings`` table whose id is
    divisible by ``every``, among all others."""
    vectors = read_table(spark, warehouse, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors.where(F.col("vec_id") % every == 0), vectors)
