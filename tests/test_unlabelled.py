"""Learning from unlabelled documents against a plain loop; texts are made up."""

import math
import random
from collections import Counter

from nbflow.operators import model as nb
from nbflow.plans import feedback_jobs
from nbflow.plans.feedback_jobs import learn_from_unlabelled


def predict(documents, text):
    total, docs, counts = len(documents), Counter(c for c, _ in documents), {}
    for label, words in documents:
        counts.setdefault(label, Counter()).update(words.split())
    size = {c: sum(n.values()) + len(n) for c, n in counts.items() if n}
    score = lambda c: math.log(docs[c] / total) + sum(math.log((counts[c][w] + 1) / size[c]) for w in text.split())
    return min(size, key=lambda c: (-score(c), c))


def test_rounds_equal_a_plain_loop(spark):
    rng = random.Random(12)
    write = lambda c: " ".join(rng.choice((f"{c}{rng.randrange(12)}", f"w{rng.randrange(30)}")) for _ in range(6))
    train = [(c, write(c)) for c in "aabbc"]
    unlabelled = [write(rng.choice("abc")) for _ in range(40)]
    tests = [(c, write(c)) for c in "abc" * 10]

    want, known, before = [(0, 0, sum(predict(train, t) == c for c, t in tests))], train, None
    for number in range(1, 11):
        found = [predict(known, t) for t in unlabelled]
        changed = len(found) if before is None else sum(x != y for x, y in zip(found, before))
        known, before = train + list(zip(found, unlabelled)), found
        want.append((number, changed, sum(predict(known, t) == c for c, t in tests)))
        if not changed:
            break
    assert len(want) > 3

    schema = "doc_id long, label string, text string"
    table = lambda rows: spark.createDataFrame([(i, c, t) for i, (c, t) in enumerate(rows)], schema)
    unknown = nb.token_frequencies(table([(None, t) for t in [*unlabelled, "", " "]]), ("doc_id",))
    model, report = learn_from_unlabelled(nb.train(table(train)), unknown, nb.token_frequencies(table(tests)))
    assert report == want
    assert sum(r.n_docs for r in model.class_counts.collect()) == len(train) + len(unlabelled)


def test_each_model_classifies_all_documents_once(spark, monkeypatch):
    calls, classify = [], feedback_jobs.sc.classify_frequencies
    monkeypatch.setattr(feedback_jobs.sc, "classify_frequencies", lambda *a, **k: calls.append(a) or classify(*a, **k))
    table = lambda rows: spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, label string, text string")
    known = table([("a", "x x y"), ("b", "z z y"), ("b", "z")])
    unknown = nb.token_frequencies(table([(None, "x v"), (None, "z w"), (None, "v v v")]), ("doc_id",))
    start = nb.train(known)
    model, report = learn_from_unlabelled(start, unknown, nb.token_frequencies(known))
    assert report[-1][1] == 0
    # The last round changes no class, so its model is the one before.
    assert len(calls) == len(report) - 1
    assert sum(r.n for r in model.token_counts.collect()) == 7 + 7
