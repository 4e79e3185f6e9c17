"""How documents meet the counts of the tokens they share with classes."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nbflow.operators import model as nb
from nbflow.operators import scoring as sc

# 40 classes, so that their weights take two rows for a token all know.
TRAINING = [(f"c{i:02d}", f"all all t{i} t{i} u{i % 7} {'all ' * (i % 5)}") for i in range(40)]
TEXTS = {1: "all t3 t3 t39", 2: "u2 u2 all all new", 3: "", 4: "t38 u3 u3", 5: "new"}


def expected_scores():
    counts = {label: Counter(text.split()) for label, text in TRAINING}
    return {
        (doc, label): math.log(1 / 40)
        + sum(math.log((c[t] + 1) / (sum(c.values()) + len(c))) for t in text.split())
        for doc, text in TEXTS.items()
        for label, c in counts.items()
    }


@pytest.mark.parametrize("sent", [0, 2, 9, 200_000])
def test_frequent_and_rare_tokens_add_up(spark, monkeypatch, sent):
    monkeypatch.setattr(sc, "SENT_ROWS", sent)
    model = nb.train(spark.createDataFrame(TRAINING, "label string, text string"))
    documents = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    scores = expected_scores()
    found = {(r.doc_id, r.candidate): r.log_score for r in sc.score_documents(model, documents, ("doc_id",)).collect()}
    assert found == pytest.approx(scores)
    best = {r.doc_id: (r.predicted, r.log_score) for r in sc.classify(model, documents, ("doc_id",)).collect()}
    assert {doc: score for doc, (_, score) in best.items()} == pytest.approx(
        {doc: max(scores[doc, label] for label, _ in TRAINING) for doc in TEXTS}
    )
    assert all(scores[doc, label] == pytest.approx(score) for doc, (label, score) in best.items())


def test_all_tokens_of_a_document_stay_in_one_task(spark):
    documents = spark.range(20).select(F.col("id").alias("doc_id"), F.lit(" ".join(map(str, range(50)))).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tf = nb.token_frequencies(documents, ("doc_id",)).withColumn("task", F.spark_partition_id())
        tasks = [r.n for r in tf.groupBy("doc_id").agg(F.count_distinct("task").alias("n")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks == [1] * 20


def test_tokens_are_counted_within_their_document(spark):
    """Counting keeps no table of tokens that grows with the documents of a task."""
    texts = {1: "b a b  b c a", 2: "", 3: None, 4: "é é e"}
    tf = nb.token_frequencies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), ("doc_id",))
    assert "Aggregate" not in tf._jdf.queryExecution().executedPlan().toString()
    found = {(r.doc_id, r.n_tokens, r.token, r.tf) for r in tf.collect()}
    counts = {doc: Counter((text or "").split()) for doc, text in texts.items()}
    assert found == {(doc, c.total(), *x) for doc, c in counts.items() for x in [*c.items(), (None, 0)]}


@pytest.mark.parametrize("places", [1, 2])
def test_a_document_keeps_only_the_best_classes_of_a_row_of_weights(spark, places):
    model = nb.train(spark.createDataFrame(TRAINING, "label string, text string"))
    documents = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    rows = sc._contenders(model, nb.token_frequencies(documents, ("doc_id",)), ("doc_id",), places).collect()
    # Two rows of weights hold the 40 classes, and one row stands for the document.
    assert max(Counter(r.doc_id for r in rows).values()) == 3
    assert max(len(r["first"]) for r in rows) == places
    scores = expected_scores()
    for doc in TEXTS:
        found = sorted((c.neg, c.candidate) for r in rows if r.doc_id == doc for c in r["first"])
        assert -found[0][0] == pytest.approx(max(scores[doc, label] for label, _ in TRAINING))


def test_explanations_add_up_repeated_rows_of_a_document(spark):
    model = nb.train(spark.createDataFrame(TRAINING, "label string, text string"))
    documents = spark.createDataFrame([(1, "t3 t3 all"), (1, "t3 t3 all")], "doc_id long, text string")
    assert {(r.token, r.tf) for r in sc.explain(model, documents).collect()} == {("t3", 4), ("all", 2)}


def test_counts_of_a_token_are_together_before_they_are_laid_out_by_class(spark):
    counts = spark.createDataFrame([("a", "x", 2), ("b", "x", 1)], "label string, token string, n long")
    numbers = spark.createDataFrame([("a", 0, 0), ("b", 0, 1)], "candidate string, _block long, _slot long")
    weights = sc._weights(nb.NaiveBayesModel(counts, counts), numbers)
    plan = weights._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("hashpartitioning(token") :]
    (row,) = weights.collect()
    assert (row["_total"], row["_weights"][2]) == (3, None)
    assert row["_weights"][:2] == pytest.approx([math.log(3), math.log(2)])


def test_rare_tokens_of_a_document_are_in_one_task_again_when_summed(spark):
    words = spark.range(400).selectExpr("id % 20 AS doc_id", "20L AS n_tokens", "string(id) AS token", "1L AS tf")
    known = F.array(F.lit(None).cast("double"), F.lit(0.5), *[F.lit(None).cast("double")] * 30).alias("_weights")
    rare = words.select("token", F.lit(0).alias("_block"), known)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        met = sc._meet_rare(words, rare, ["token"], ("doc_id",)).withColumn("task", F.spark_partition_id())
        found = met.groupBy("doc_id").agg(F.count_distinct("task").alias("n"), F.sum(F.col("_weights")[1]).alias("sum"))
        assert {(r.n, r["sum"]) for r in found.collect()} == {(1, 10.0)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
