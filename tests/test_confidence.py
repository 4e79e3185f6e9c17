"""Bootstrap intervals against drawing whole documents; labels are made up."""

import os
import random

import pytest

from nbflow.operators.confidence import f1_change_intervals
from nbflow.plans import saved_jobs

SCHEMA = "run string, label string, predicted_a string, predicted_b string"


def f1(pairs):
    labels = {x for pair in pairs for x in pair}
    each = []
    for c in labels:
        hits = sum(a == b == c for a, b in pairs)
        each.append(2 * hits / sum((a == c) + (b == c) for a, b in pairs))
    return {"micro": sum(a == b for a, b in pairs) / len(pairs), "macro": sum(each) / len(each)}


def changes(rows):
    a, b = f1([(r[1], r[2]) for r in rows]), f1([(r[1], r[3]) for r in rows])
    return {scope: b[scope] - a[scope] for scope in a}


def test_intervals_equal_plain_resampling(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        label = rng.choice("aaabccd")
        rows.append(("r", label, label if rng.random() < 0.6 else "b", label if rng.random() < 0.7 else rng.choice("ae")))
    rows += [("same", "a", "b", "b"), ("same", "c", "c", "c"), ("one", "a", "b", "a")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {(r.run, r.scope): r for r in f1_change_intervals(table, ("run",)).collect()}
    mixed = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA).repartition(5)
    assert {(r.run, r.scope): r for r in f1_change_intervals(mixed, ("run",)).collect()} == found

    own = [r for r in rows if r[0] == "r"]
    draws = [changes(rng.choices(own, k=len(own))) for _ in range(3000)]
    for scope in ("micro", "macro"):
        row = found["r", scope]
        assert row.f1_b - row.f1_a == pytest.approx(changes(own)[scope])
        below = sum(d[scope] < row.lower for d in draws) / len(draws)
        above = sum(d[scope] > row.upper for d in draws) / len(draws)
        assert 0.01 < below < 0.045 and 0.01 < above < 0.045
        assert (found["same", scope].lower, found["same", scope].upper) == (0, 0)
        assert (found["one", scope].lower, found["one", scope].upper) == (1, 1)


def test_every_pair_of_runs_has_two_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    pairs = saved_jobs.compare_prediction_runs(spark, folder).where("n_common > 0").count()
    rows = saved_jobs.compare_runs_with_confidence(spark, folder).collect()
    assert len(rows) == 2 * pairs and all(r.lower <= r.f1_b - r.f1_a <= r.upper for r in rows)
