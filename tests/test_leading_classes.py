"""Prediction without scoring every class; models and documents are made up."""

import math
import random

from nbflow.operators import model as nb
from nbflow.operators import scoring as sc

CLASSES, TOKENS = "label string, n_docs long", "label string, token string, n long"


def best_classes(classes, tokens, documents):
    """Each document against each class."""
    total, sizes = sum(n for _, n in classes), {}
    for label, _, n in tokens:
        sizes[label] = sizes.get(label, 0) + n + 1
    counts = {(label, token): n for label, token, n in tokens}
    lines = [(c, math.log(n / total) if n else -math.inf, math.log(sizes[c])) for c, n in classes if c in sizes]
    found = {}
    for doc, text in documents:
        words = text.split()
        score = lambda c, p, q: p - len(words) * q + sum(math.log(counts.get((c, w), 0) + 1) for w in words)
        found[doc] = min((-score(*line), line[0]) for line in lines)[1]
    return found


def check(spark, classes, tokens, documents):
    model = nb.NaiveBayesModel(spark.createDataFrame(classes, CLASSES), spark.createDataFrame(tokens, TOKENS))
    found = sc.classify(model, spark.createDataFrame(documents, "doc_id long, text string"), ("doc_id",))
    assert {r.doc_id: r.predicted for r in found.collect()} == best_classes(classes, tokens, documents)
    return sc.leading_classes(model).count()


def lengths(*numbers):
    return [(n, "unknown " * n) for n in numbers]


def test_random_models(spark):
    rng = random.Random(7)
    for size in (1, 5, 60):
        classes = [(f"c{i}", rng.choice([0, 1, 2, rng.randint(1, 900)])) for i in range(size)]
        tokens = [(c, f"t{rng.randrange(40)}", rng.randint(1, 4 * n + 1)) for c, n in classes]
        texts = [(i, " ".join(f"t{rng.randrange(80)}" for _ in range(rng.choice([0, 1, 2, 9])))) for i in range(40)]
        check(spark, classes, tokens, texts)


def test_every_class_leads_at_some_length(spark):
    # Class i overtakes class i - 1 after about i more words.
    log_size, log_docs, classes, tokens = 30.0, 30.0, [], []
    for i in range(1, 9):
        log_size, log_docs = log_size - 1.5, log_docs - 1.5 * i
        if log_docs < 0:
            break
        classes.append((f"c{i}", round(math.exp(log_docs))))
        tokens.append((f"c{i}", "t", round(math.exp(log_size))))
    assert check(spark, classes, tokens, lengths(*range(12))) == len(classes)


def test_ties_go_to_the_smallest_label(spark):
    classes = [("b", 4), ("a", 4), ("c", 4), ("z", 2), ("y", 2)]
    tokens = [("b", "s", 9), ("a", "t", 9), ("c", "u", 999), ("z", "v", 4), ("y", "w", 4)]  # all meet at one word
    check(spark, classes, tokens, lengths(0, 1, 2, 3) + [(9, "t s")])


def test_hundred_thousand_labels(spark):
    rng = random.Random(8)
    classes = [(f"c{i}", rng.randint(1, 50)) for i in range(100_000)]
    tokens = [(c, f"t{rng.randrange(9000)}", rng.randint(n, 9 * n)) for c, n in classes]
    texts = [(i, " ".join(f"t{rng.randrange(20_000)}" for _ in range(n))) for i, n in enumerate((0, 1, 2, 5, 20))]
    assert check(spark, classes, tokens, texts) < 100
