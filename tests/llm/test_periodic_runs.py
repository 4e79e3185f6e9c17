import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F
from rows import DOCUMENT, documents

from nbflow.llm.periodic_runs import collapse_runs, find_runs, run_report, strongest_run


def all_runs(words, min_words=24, min_periods=3):
    """Every run, by comparing each word with the one q places on, for each q."""
    found = []
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            stretch = words[i : i + length]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, q))
            if length >= max(min_words, min_periods * q) and not smaller:
                found.append((i, length, q))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = [rng.randint(0, 3) for _ in range(rng.randint(0, 10))]
    for _ in range(rng.randint(0, 3)):
        group = [rng.randint(0, 2) for _ in range(rng.randint(1, 18))]
        words += (group * 20)[: rng.randint(1, 90)] + [rng.randint(0, 2)] * rng.randint(0, 2)
    return words


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 4))]
        lengths = [len(t) for t in texts]
        for least in ((24, 3), (5, 3), (1, 4)):
            want = [(s + sum(lengths[:i]), n, q) for i, t in enumerate(texts) for s, n, q in all_runs(t, *least)]
            numbers, owners = np.array(sum(texts, []), np.int64), np.repeat(np.arange(len(texts)), lengths)
            assert list(map(tuple, find_runs(numbers, owners, *least).tolist())) == want


def test_documents_are_collapsed(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{x}" for x in repetitive(rng)) for _ in range(40)] + ["é x \t\n" * 30, "long " * 200_000]
    rows = documents() + [(None, t, None, None, 0) for t in texts]
    found = collapse_runs(spark.createDataFrame(rows, DOCUMENT.replace("n_chars", "runs"))).collect()
    want = []
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 5000 else [(0, len(words), 1)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        want.append((str(doc), len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    assert sorted((str(r[0]), r[1], [tuple(x) for x in r[2]], r[3]) for r in found) == sorted(want)


def test_strongest_run_is_compared_exactly(spark):
    runs = [(0, 10**9 + 1, 10**8), (5, 10**9, 10**8), (7, 30, 3), (7, 20, 2), (1, 30, 3)]
    table = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start long, length long, period long>>")
    best = [r[0] and tuple(r[0]) for r in table.select(strongest_run(F.col("runs"))).collect()]
    assert best == [min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])), None]


def test_no_rows(spark):
    assert run_report(spark.createDataFrame([], DOCUMENT)).collect() == []
