"""Train on the training tree, classify the test tree, and study the results."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nbflow.functions.metrics import nan_ratio
from nbflow.functions.text import path_segment
from nbflow.operators import evaluation as ev
from nbflow.operators import model as nb
from nbflow.operators import scoring as sc
from nbflow.plans.common import fresh_dir, materialize, stored_model, test_documents, trained_model, training_documents
from nbflow.plans.model_jobs import vocabulary_overlap
from nbflow.sources.corpus import corpus_documents, listing_from_directory


def test_frequencies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-document token counts of the test tree, tokenised once and stored."""
    return materialize(nb.token_frequencies(test_documents(spark, warehouse)), fresh_dir(spark, "test_tokens"))


def test_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Log score of every test document against every candidate class."""
    model = trained_model(spark, warehouse)
    return sc.score_frequencies(model, test_frequencies(spark, warehouse))


def score_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Log score of every test document against every candidate class."""
    return test_scores(spark, warehouse)


def classify_test_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Best class and its score for every test document (ties to the
    smallest label)."""
    model = trained_model(spark, warehouse)
    return sc.classify_frequencies(model, test_frequencies(spark, warehouse))


def classify_directories(
    spark: SparkSession, train_root: str, test_root: str, output_dir: str | None = None
) -> DataFrame:
    """Train on one class-per-directory folder and classify the files of another.

    Every file counts whose name starts with neither '_' nor '.', empty ones
    included. The predictions are saved to ``output_dir``, a new folder."""
    work = fresh_dir(spark, "directories")
    model = stored_model(nb.train(corpus_documents(listing_from_directory(spark, train_root), copies=False)), f"{work}/model")
    predictions = sc.classify(model, corpus_documents(listing_from_directory(spark, test_root), copies=False))
    target = output_dir or f"{work}/predictions"
    predictions.write.parquet(target)
    return spark.read.parquet(target)


def class_confusion_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pairs of labels that the model confuses, worst first, with the overlap of
    their vocabularies: a guide to where relabelling pays. Labels without
    training tokens share nothing."""
    model = trained_model(spark, warehouse)
    found = sc.classify_frequencies(model, test_frequencies(spark, warehouse)).where("label != predicted")
    first, second = F.least("label", "predicted"), F.greatest("label", "predicted")
    pairs = found.groupBy(first.alias("label_a"), second.alias("label_b")).agg(
        F.count_if(F.col("label") < F.col("predicted")).alias("n_a_as_b"),
        F.count_if(F.col("label") > F.col("predicted")).alias("n_b_as_a"),
        F.count(F.lit(1)).alias("n_confused"),
    )
    overlap = vocabulary_overlap(model.token_counts)
    rank = F.row_number().over(Window.orderBy(F.desc("n_confused"), "label_a", "label_b"))
    return pairs.join(overlap, ["label_a", "label_b"], "left").select(
        rank.alias("rank"),
        "label_a",
        "label_b",
        "n_a_as_b",
        "n_b_as_a",
        "n_confused",
        F.coalesce("shared", F.lit(0)).alias("shared"),
        F.coalesce("jaccard", F.lit(0.0)).alias("jaccard"),
    )


def confusion_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """One-vs-rest tp, fp and fn per label for the test predictions."""
    return ev.confusion_counts(classify_test_documents(spark, warehouse))


def confusion_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Test documents per (true label, predicted label)."""
    return ev.confusion_matrix(classify_test_documents(spark, warehouse))


def top_k_candidates(spark: SparkSession, warehouse: str, k: int = 3) -> DataFrame:
    """The k best classes of each test document."""
    return sc.top_k_candidates(test_scores(spark, warehouse), k)


def prediction_margin(spark: SparkSession, warehouse: str) -> DataFrame:
    """Gap between the best and second-best class of each test document."""
    found = sc.best_two(trained_model(spark, warehouse), test_frequencies(spark, warehouse))
    return found.drop("log_score")


def class_posteriors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Normalised posterior of each candidate per test document."""
    return sc.class_posteriors(test_scores(spark, warehouse))


def misclassified_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Wrongly classified test documents with the score of their true class."""
    s = sc.scores_with_truth(test_scores(spark, warehouse))
    return s.where(F.col("predicted") != F.col("label"))


def explain_predictions(spark: SparkSession, warehouse: str, k: int = 5) -> DataFrame:
    """For each test document, the k tokens that pushed it most toward the
    winning class over the runner-up."""
    tf = test_frequencies(spark, warehouse).drop("label")
    return sc.explain_frequencies(trained_model(spark, warehouse), tf, k)


def accuracy_by_length(spark: SparkSession, warehouse: str) -> DataFrame:
    """Test accuracy per document-length bucket (tokens: 0, 1-9, 10-99,
    100-999, 1000+)."""
    tf = test_frequencies(spark, warehouse)
    pred = sc.classify_frequencies(trained_model(spark, warehouse), tf)
    lengths = tf.where(F.col("token").isNull()).select("doc_id", "n_tokens").distinct()
    n = F.col("n_tokens")
    bucket = (
        F.when(n == 0, "0").when(n < 10, "1-9").when(n < 100, "10-99").when(n < 1000, "100-999").otherwise("1000+")
    )
    return (
        pred.join(lengths, "doc_id")
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.sum((F.col("predicted") == F.col("label")).cast("long")).alias("n_correct"),
        )
        .select("bucket", "n_docs", F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
                nan_ratio(F.col("n_correct"), F.col("n_docs")).alias("accuracy"))
    )


def class_report_by_subtree(spark: SparkSession, warehouse: str) -> DataFrame:
    """Precision, recall and F1 of the test predictions per test subtree."""
    pred = classify_test_documents(spark, warehouse).withColumn("subtree", path_segment("doc_id", 4))
    return ev.classification_report(pred, by=("subtree",))


def held_out_predictions(tf: DataFrame, folds: int) -> DataFrame:
    """``(fold, doc_id, label, predicted, log_score)`` of every document, by a
    model of the documents in the other folds. ``tf`` holds the token counts of
    the documents with their fold."""
    per_fold = nb.train_frequencies(tf, ("doc_id",), key="fold")
    model = stored_model(nb.leave_one_out(per_fold, folds), fresh_dir(tf.sparkSession, "fold_models"))
    return sc.classify_frequencies(model, tf)


def folded_frequencies(spark: SparkSession, warehouse: str, folds: int) -> DataFrame:
    """Per-document token counts of the training tree, tokenised once and
    stored, with each document's fold: its file_id mod ``folds``."""
    docs = training_documents(spark, warehouse).withColumn("fold", F.pmod("file_id", F.lit(folds)).cast("int"))
    return materialize(nb.token_frequencies(docs, ("fold", "doc_id", "label")), fresh_dir(spark, "fold_tokens"))


def kfold_cross_validation(spark: SparkSession, warehouse: str, folds: int = 5) -> DataFrame:
    """Report of k-fold cross-validation on the training tree, by fold."""
    predictions = held_out_predictions(folded_frequencies(spark, warehouse, folds), folds)
    return ev.classification_report(predictions, by=("fold",))


def known_frequencies(tf: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per-document token counts without the tokens that ``vocabulary`` lacks.
    Documents stay, also those that lose all tokens."""
    known = tf.join(vocabulary, "token", "left_semi").unionByName(tf.where(F.col("token").isNull()))
    sizes = known.groupBy("doc_id", "label").agg(F.sum("tf").alias("n_tokens"))
    return known.drop("n_tokens").join(sizes, ["doc_id", "label"])


def compare_smoothing_formulas(spark: SparkSession, warehouse: str) -> DataFrame:
    """Test predictions per label under three ways to smooth: with each class's
    own vocabulary size, as this classifier does, with that of all classes, and
    the latter with unknown test tokens skipped."""
    own = trained_model(spark, warehouse)
    tests = test_frequencies(spark, warehouse)
    vocabulary = materialize(own.token_counts.select("token").distinct(), fresh_dir(spark, "vocabulary"))
    sizes = nb.class_denominators(own.token_counts).withColumn("all_tokens", F.lit(vocabulary.count()))
    shared = sizes.select("label", (F.col("n_tokens") + F.col("all_tokens")).alias("denominator"))
    terms = materialize(nb.class_terms(own.class_counts, shared), fresh_dir(spark, "class_terms"))
    textbook = replace(own, terms=terms)
    formulas = {
        "own_vocabulary": (own, tests),
        "global_vocabulary": (textbook, tests),
        "known_tokens": (textbook, known_frequencies(tests, vocabulary)),
    }
    one, none = F.lit(1), F.lit(0)
    hit = F.when(F.col("label") == F.col("predicted"), one).otherwise(none)

    def row(label: F.Column, *counts: F.Column) -> F.Column:
        names = ("n_docs", "n_predicted", "n_correct")
        return F.struct(label.alias("label"), *[n.cast("long").alias(name) for n, name in zip(counts, names)])

    rows = []
    for formula, (model, tf) in formulas.items():
        sides = F.array(row(F.col("label"), one, none, hit), row(F.col("predicted"), none, one, none))
        candidates = own.terms.select(F.inline(F.array(row(F.col("candidate"), none, none, none))))
        found = sc.classify_frequencies(model, tf).select(F.inline(sides)).unionByName(candidates)
        rows.append(found.withColumn("formula", F.lit(formula)))
    counts = rows[0].unionByName(rows[1]).unionByName(rows[2]).where(F.col("label").isNotNull())
    return counts.groupBy("formula", "label").agg(*[F.sum(c).alias(c) for c in ("n_docs", "n_predicted", "n_correct")])


# Retraining points of the learning curve (UTC quarter starts).
LEARNING_CURVE_CUTOFFS = (
    "2025-04-01",
    "2025-07-01",
    "2025-10-01",
    "2026-01-01",
    "2026-04-01",
    "2026-07-01",
    "2026-10-01",
    "2027-01-01",
)


def learning_curve(
    spark: SparkSession, warehouse: str, cutoffs: tuple[str, ...] = LEARNING_CURVE_CUTOFFS
) -> DataFrame:
    """Test accuracy of models trained on the documents listed before each
    cutoff. Counts are taken once per listing period and accumulated, so the
    models for all cutoffs cost one pass over the training text."""
    stamps = [dt.datetime.fromisoformat(c).replace(tzinfo=dt.timezone.utc) for c in cutoffs]
    micros = [int(s.timestamp() * 1_000_000) for s in stamps]
    docs = training_documents(spark, warehouse, keep=("listed_at",))
    lt = F.unix_micros("listed_at")
    # period i: listed before cutoff i and not before cutoff i-1; the
    # documents of period i train every model from cutoff i on.
    period = F.lit(len(micros))
    for i in reversed(range(len(micros))):
        period = F.when(lt < F.lit(micros[i]), F.lit(i)).otherwise(period)
    docs = docs.withColumn("period", period).where(F.col("period") < len(micros))
    doc_counts = nb.class_doc_counts(docs, key="period")
    tok_counts = nb.class_token_counts(docs, key="period")
    cuts = range(len(micros))
    spread = doc_counts.select(F.explode(F.sequence("period", F.lit(cuts[-1]))).alias("cut"), "label", "n_docs")
    so_far = [F.coalesce(F.sum(F.when(F.col("period") <= i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in cuts]
    model = stored_model(
        nb.numbered_models(
            spread.groupBy("cut", "label").agg(F.sum("n_docs").cast("long").alias("n_docs")),
            tok_counts.groupBy("label", "token").agg(F.sum("n").alias("n"), *so_far),
            "cut",
            len(cuts),
        ),
        fresh_dir(spark, "curve_models"),
    )
    # Tokenise the test tree once; each model scores the same stored counts.
    tests = test_frequencies(spark, warehouse).withColumn("cut", F.explode(F.array(*[F.lit(i) for i in cuts])))
    pred = sc.classify_frequencies(model, tests)
    n_train = model.class_counts.groupBy("cut").agg(F.sum("n_docs").cast("long").alias("n_train"))
    cut_ts = F.timestamp_micros(F.element_at(F.array(*[F.lit(m) for m in micros]), F.col("cut") + 1))
    acc = pred.groupBy("cut").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(F.coalesce((F.col("predicted") == F.col("label")).cast("long"), F.lit(0))).alias("n_correct"),
    )
    return acc.join(n_train, "cut", "left").select(
        cut_ts.alias("cutoff"),
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        "n_test",
        nan_ratio(F.col("n_correct"), F.col("n_test")).alias("accuracy"),
    )
