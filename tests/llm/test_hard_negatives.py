import math
import random

from pyspark.sql import functions as F

from nbflow.llm.hard_negatives import hard_negatives

VECTOR = "vec_id long, label int, vector array<double>, row string"


def brute_force(rows, is_anchor):
    usable = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole = (label, [max(min(math.floor(256 * x), 2**63 - 1), -(2**63)) for x in vector])
            usable[i] = min(whole, usable.get(i, whole))
    found = []
    for a, (label, vector) in usable.items():
        if is_anchor(a):
            scores = sorted(
                (-sum(x * y for x, y in zip(vector, v)), i, own)
                for i, (own, v) in usable.items()
                if i != a and len(v) == len(vector)
            )
            for s, p, _ in [x for x in scores if x[2] == label][:5]:
                near = [x for x in scores if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s]
                found += [(a, p, rank, n, -s, -m) for rank, (m, n, _) in enumerate(near[:3], 1)]
    return sorted(found)


def clustered(n, size, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    return [(i, rng.randint(0, 3), [x + rng.gauss(0, 0.4) for x in rng.choice(centres)], None) for i in range(n)]


def test_negatives_equal_brute_force(spark):
    rows = clustered(300, 20, 1) + [(1000 + i, *r[1:]) for i, r in enumerate(clustered(60, 3, 2))]
    same = [(2000 + i, i % 3, [0.5] * 20, None) for i in range(80)]  # ties
    odd = [(3000, None, [1.0] * 20, None), (3001, 1, None, None), (3002, 1, [float("nan")] * 20, None),
           (3003, 1, [None] + [1.0] * 19, None), (3004, 2, [0.0] * 20, None), (None, 1, [1.0] * 20, None),
           (3005, 2, [], None), (3010, 2, [], None), (3006, 1, [1e7, -2e7, 3e7], None), (3007, 1, [1e7, -2e7, 2e7], None),
           (3008, 2, [1e7, -2e7, 1e7], None), (0, 9, [1.0] * 20, None)]
    rows += same + odd + rows[:3]
    found = hard_negatives(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 5 == 0)


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], VECTOR), F.col("vec_id") % 5 == 0).collect() == []
