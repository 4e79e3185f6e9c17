"""Small hand-computed cases for training, scoring and evaluation."""

import math

import pytest
from pyspark.sql import functions as F

from nbflow.operators import evaluation as ev
from nbflow.operators import model as nb
from nbflow.operators import scoring as sc

DOC = "doc_id string, label string, text string"

# A tiny made-up corpus: fruit vs tech.
TRAIN = [
    ("d1", "fruit", "apple pear apple"),
    ("d2", "fruit", "apple apple plum"),
    ("d3", "fruit", "apple fig"),
    ("d4", "tech", "chip phone apple"),
]
TEST = [
    ("t1", "fruit", "apple apple apple chip phone"),
    ("t2", "fruit", "apple pear"),
    ("t3", "tech", "chip chip"),
    ("t4", "tech", "zzz"),
    ("t5", "fruit", "Apple Apple"),
    ("t6", "fruit", ""),
]
# (fruit score, tech score, predicted) per test document.
EXPECTED = {
    "t1": (-7.336937, -6.879356, "tech"),
    "t2": (-2.772589, -4.276666, "fruit"),
    "t3": (-5.257495, -3.583519, "tech"),
    "t4": (-2.772589, -3.178054, "fruit"),
    "t5": (-5.257495, -4.969813, "tech"),
    "t6": (-0.287682, -1.386294, "fruit"),
}


def scores_of(spark, train, test):
    model = nb.train(spark.createDataFrame(train, DOC))
    return sc.score_documents(model, spark.createDataFrame(test, DOC))


def test_own_vocabulary_smoothing(spark):
    rows = scores_of(spark, TRAIN, TEST).collect()
    got = {(r.doc_id, r.candidate): r.log_score for r in rows}
    for doc, (fruit, tech, _) in EXPECTED.items():
        assert got[(doc, "fruit")] == pytest.approx(fruit, abs=1e-6)
        assert got[(doc, "tech")] == pytest.approx(tech, abs=1e-6)


def test_predictions_and_report(spark):
    model = nb.train(spark.createDataFrame(TRAIN, DOC))
    pred = sc.classify(model, spark.createDataFrame(TEST, DOC))
    assert {r.doc_id: r.predicted for r in pred.collect()} == {d: e[2] for d, e in EXPECTED.items()}
    counts = {r.label: (r.tp, r.fp, r.fn) for r in ev.confusion_counts(pred).collect()}
    assert counts == {"fruit": (2, 1, 2), "tech": (1, 2, 1)}
    report = {(r.scope, r.label): r for r in ev.classification_report(pred).collect()}
    macro = report[("macro", None)]
    assert (macro.precision, macro.recall) == (pytest.approx(0.5), pytest.approx(0.5))
    assert macro.f1 == pytest.approx(0.485714, abs=1e-6)
    micro = report[("micro", None)]
    assert micro.precision == micro.recall == micro.f1 == pytest.approx(0.5)


def test_priors_and_denominators(spark):
    model = nb.train(spark.createDataFrame(TRAIN, DOC))
    priors = {r.label: r.prior for r in nb.class_priors(model.class_counts).collect()}
    assert priors == {"fruit": 0.75, "tech": 0.25}
    den = {r.label: (r.n_tokens, r.vocab_size, r.denominator) for r in nb.class_denominators(model.token_counts).collect()}
    assert den == {"fruit": (8, 4, 12), "tech": (3, 3, 6)}
    unseen = {r.label: r.unseen_likelihood for r in nb.unseen_likelihoods(model.token_counts).collect()}
    assert unseen["fruit"] == pytest.approx(1 / 12) and unseen["tech"] == pytest.approx(1 / 6)
    lik = {(r.label, r.token): r.likelihood for r in nb.token_likelihoods(model.token_counts).collect()}
    assert lik[("fruit", "apple")] == pytest.approx(0.5) and lik[("tech", "apple")] == pytest.approx(1 / 3)


def test_tie_goes_to_smallest_label(spark):
    model = nb.train(spark.createDataFrame([("1", "b", "x"), ("2", "a", "x")], DOC))
    pred = sc.classify(model, spark.createDataFrame([("q", None, "x")], DOC)).collect()
    assert pred[0].predicted == "a"
    assert pred[0].log_score == pytest.approx(-0.693147, abs=1e-6)


def test_empty_training_class_counts_in_priors_but_is_no_candidate(spark):
    train = TRAIN + [("d5", "void", "")]
    model = nb.train(spark.createDataFrame(train, DOC))
    priors = {r.label: r.prior for r in nb.class_priors(model.class_counts).collect()}
    assert priors == {"fruit": pytest.approx(0.6), "tech": pytest.approx(0.2), "void": pytest.approx(0.2)}
    cands = {r.candidate for r in sc.score_documents(model, spark.createDataFrame(TEST, DOC)).collect()}
    assert cands == {"fruit", "tech"}


def test_null_labels_are_left_out_of_training_but_scored(spark):
    train = TRAIN + [("d9", None, "apple apple")]
    test = TEST + [("t9", None, "pear")]
    model = nb.train(spark.createDataFrame(train, DOC))
    pred = sc.classify(model, spark.createDataFrame(test, DOC))
    rows = {r.doc_id: r for r in pred.collect()}
    assert rows["t9"].predicted in {"fruit", "tech"}
    assert {r.doc_id: r.predicted for r in pred.collect() if r.doc_id != "t9"} == {d: e[2] for d, e in EXPECTED.items()}
    report = {(r.scope, r.label): r.f1 for r in ev.classification_report(pred).collect()}
    assert report[("macro", None)] == pytest.approx(0.485714, abs=1e-6)


def test_null_text_scores_the_prior(spark):
    model = nb.train(spark.createDataFrame(TRAIN, DOC))
    rows = sc.score_documents(model, spark.createDataFrame([("n", "fruit", None)], DOC)).collect()
    got = {r.candidate: r.log_score for r in rows}
    assert got["fruit"] == pytest.approx(math.log(0.75)) and got["tech"] == pytest.approx(math.log(0.25))


def test_token_order_and_partitioning_do_not_change_scores(spark):
    model = nb.train(spark.createDataFrame(TRAIN, DOC))
    a = sc.score_documents(model, spark.createDataFrame([("x", "f", "apple chip pear apple")], DOC)).collect()
    b = sc.score_documents(model, spark.createDataFrame([("x", "f", "pear apple apple chip")], DOC).repartition(3)).collect()
    assert {(r.candidate, round(r.log_score, 9)) for r in a} == {(r.candidate, round(r.log_score, 9)) for r in b}


METRIC = "label string, predicted string"


@pytest.mark.parametrize(
    "rows, per_class, macro, micro",
    [
        (
            [("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("b", "c"), ("c", "c")],
            {"a": (1, 2 / 3, 0.8), "b": (0.5, 0.5, 0.5), "c": (0.5, 1, 2 / 3)},
            (0.666667, 0.722222, 0.655556),
            (2 / 3, 2 / 3, 2 / 3),
        ),
        (
            [("a", "a"), ("a", "c"), ("b", "a")],
            {"a": (0.5, 0.5, 0.5), "b": (math.nan, 0, math.nan), "c": (0, math.nan, math.nan)},
            (math.nan, math.nan, math.nan),
            (1 / 3, 1 / 3, 1 / 3),
        ),
        ([("a", "b"), ("b", "a")], {"a": (0, 0, math.nan), "b": (0, 0, math.nan)}, (0, 0, math.nan), (0, 0, math.nan)),
        ([], {}, (math.nan, math.nan, math.nan), (math.nan, math.nan, math.nan)),
    ],
)
def test_metric_rules(spark, rows, per_class, macro, micro):
    pred = spark.createDataFrame(rows, METRIC)
    report = {(r.scope, r.label): (r.precision, r.recall, r.f1) for r in ev.classification_report(pred).collect()}

    def same(x, y):
        return (math.isnan(x) and math.isnan(y)) or x == pytest.approx(y, abs=1e-6)

    for label, want in per_class.items():
        assert all(same(g, w) for g, w in zip(report[("class", label)], want))
    assert all(same(g, w) for g, w in zip(report[("macro", None)], macro))
    assert all(same(g, w) for g, w in zip(report[("micro", None)], micro))
    assert len([k for k in report if k[0] == "class"]) == len(per_class)


def test_fp_sum_equals_fn_sum(spark):
    pred = spark.createDataFrame([("a", "b"), ("b", "b"), ("c", "a"), ("a", "a")], METRIC)
    c = ev.confusion_counts(pred).agg(F.sum("fp"), F.sum("fn"), F.sum("tp")).first()
    assert c[0] == c[1] and c[2] + c[1] == 4


def test_scoring_plan_has_no_python_udf_or_cartesian_product(spark):
    model = nb.train(spark.createDataFrame(TRAIN, DOC))
    plan = sc.classify(model, spark.createDataFrame(TEST, DOC))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
