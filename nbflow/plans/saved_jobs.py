"""Jobs over saved stage files: a saved model's count files and the
prediction files of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nbflow.operators import evaluation as ev
from nbflow.operators import model as nb
from nbflow.operators import scoring as sc
from nbflow.operators.confidence import DRAWS, f1_change_intervals
from nbflow.plans.common import fresh_dir, materialize, stored_model, test_documents
from nbflow.sources import stage_files as sf
from nbflow.sources.incoming import stored_versions
from nbflow.sources.stage_lines import (
    load_predictions,
    prediction_line_status,
    read_stage_lines,
    saved_model_line_status,
    saved_model_tables,
)
from nbflow.sources.tables import read_table


def _model_lines(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, warehouse, "model_class_lines"), read_table(spark, warehouse, "model_token_lines")


def saved_model_status(spark: SparkSession, warehouse: str) -> DataFrame:
    return saved_model_line_status(*_model_lines(spark, warehouse))


def validate_saved_model(spark: SparkSession, warehouse: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every line of a saved model's count files; lines that are
    neither ok, skipped nor duplicates go to a quarantine table."""
    judged = materialize(saved_model_status(spark, warehouse), fresh_dir(spark, "model_line_status"))
    bad = judged.where(~F.col("status").isin("ok", "skipped", "duplicate"))
    bad.write.mode("overwrite").parquet(quarantine_dir or fresh_dir(spark, "quarantined_model_lines"))
    return judged.select("line_id", "kind", "status")


def load_model_lines(
    class_lines: DataFrame, token_lines: DataFrame, quarantine_dir: str | None = None
) -> nb.NaiveBayesModel:
    """The model that the valid lines of its count files hold. Lines that are
    neither valid, copies nor from bookkeeping files go to a quarantine table."""
    spark = class_lines.sparkSession
    judged = materialize(saved_model_line_status(class_lines, token_lines), fresh_dir(spark, "model_line_status"))
    judged.where(~F.col("status").isin("ok", "skipped", "duplicate")).write.mode("overwrite").parquet(
        quarantine_dir or fresh_dir(spark, "quarantined_model_lines")
    )
    return nb.NaiveBayesModel(*saved_model_tables(judged))


def load_saved_model(spark: SparkSession, warehouse: str, quarantine_dir: str | None = None) -> nb.NaiveBayesModel:
    """The saved model of the warehouse's line tables."""
    return load_model_lines(*_model_lines(spark, warehouse), quarantine_dir)


def load_saved_token_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Typed (label, token, n) rows of a saved model's valid token lines."""
    return load_saved_model(spark, warehouse).token_counts


def saved_model_consistency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Whether each label of a saved model has both a document count and
    tokens, i.e. whether it can be predicted."""
    model = load_saved_model(spark, warehouse)
    toks = model.token_counts.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum("n").cast("long").alias("n_tokens")
    )
    both = model.class_counts.join(toks, "label", "full").fillna(0, ["n_pairs", "n_tokens"])
    return both.select(
        "label",
        "n_docs",
        "n_pairs",
        "n_tokens",
        (F.col("n_docs").isNotNull() & (F.col("n_tokens") > 0)).alias("candidate"),
    )


def validate_prediction_lines(spark: SparkSession, warehouse: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every saved prediction line; malformed ones are quarantined."""
    judged = materialize(
        prediction_line_status(read_table(spark, warehouse, "prediction_lines")), fresh_dir(spark, "prediction_status")
    )
    judged.where(F.col("status").isin("bad_fields", "bad_score")).write.mode("overwrite").parquet(
        quarantine_dir or fresh_dir(spark, "quarantined_prediction_lines")
    )
    return judged.select("line_id", "run", "status")


def load_saved_predictions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Typed rows of the valid prediction lines of all runs."""
    return load_predictions(read_table(spark, warehouse, "prediction_lines"))


def evaluate_saved_predictions(spark: SparkSession, warehouse: str, report_dir: str | None = None) -> DataFrame:
    """Per-run per-class, macro and micro report of saved predictions; the
    report is also written as Parquet."""
    report = ev.classification_report(load_saved_predictions(spark, warehouse), by=("run",))
    return materialize(report, report_dir or fresh_dir(spark, "saved_run_report"))


def _run_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """One prediction per (run, label, doc_name); keys predicted two ways
    within a run are left out."""
    preds = load_saved_predictions(spark, warehouse)
    return (
        preds.groupBy("run", "label", "doc_name")
        .agg(F.count_distinct("predicted").alias("k"), F.first("predicted").alias("predicted"))
        .where(F.col("k") == 1)
        .drop("k")
    )


def _run_pairs(docs: DataFrame) -> DataFrame:
    """Each run and the next by name. The run list is tiny; ordering it needs
    no partitioning."""
    runs = docs.select("run").distinct()
    following = F.lead("run").over(Window.orderBy("run"))
    return runs.select(F.col("run").alias("run_a"), following.alias("run_b")).where(F.col("run_b").isNotNull())


def _common_documents(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Documents that both runs of a pair predicted, with both predictions."""
    a = docs.select(F.col("run").alias("run_a"), "label", "doc_name", F.col("predicted").alias("predicted_a"))
    b = docs.select(F.col("run").alias("run_b"), "label", "doc_name", F.col("predicted").alias("predicted_b"))
    return a.join(pairs, "run_a").join(b, ["run_b", "label", "doc_name"])


def compare_prediction_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Between each run and the next (by name): predictions in common,
    changed, fixed and broken."""
    docs = _run_documents(spark, warehouse)
    pairs = _run_pairs(docs)
    right_a, right_b = F.col("predicted_a") == F.col("label"), F.col("predicted_b") == F.col("label")
    agg = _common_documents(docs, pairs).groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.count_if(F.col("predicted_a") != F.col("predicted_b")).alias("n_changed"),
        F.count_if(~right_a & right_b).alias("n_fixed"),
        F.count_if(right_a & ~right_b).alias("n_broken"),
    )
    return pairs.join(agg, ["run_a", "run_b"], "left").fillna(0, ["n_common", "n_changed", "n_fixed", "n_broken"])


def compare_runs_with_confidence(spark: SparkSession, warehouse: str, draws: int = DRAWS, seed: int = 0) -> DataFrame:
    """Micro and macro F1 of each run and the next over the documents that both
    predicted, with a 95% interval for the change."""
    docs = _run_documents(spark, warehouse)
    return f1_change_intervals(_common_documents(docs, _run_pairs(docs)), ("run_a", "run_b"), draws, seed)


def best_run_per_class(spark: SparkSession, warehouse: str) -> DataFrame:
    """For each label, the saved run with the highest F1 (NaN never wins;
    ties to the smallest run name)."""
    report = ev.classification_report(load_saved_predictions(spark, warehouse), by=("run",))
    cls = report.where(F.col("scope") == "class")
    best = cls.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min(F.when(~F.isnan("f1"), F.struct((-F.col("f1")).alias("neg"), "run"))).alias("b"),
    )
    return best.select("label", F.col("b.run").alias("best_run"), (-F.col("b.neg")).alias("f1"), "n_runs")


def score_quantiles_per_run(spark: SparkSession, warehouse: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the finite saved scores per (run, predicted)."""
    preds = load_saved_predictions(spark, warehouse).where(
        ~F.isnan("log_score") & (F.abs("log_score") != F.lit(float("inf")))
    )
    q = preds.groupBy("run", "predicted").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("log_score", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select("run", "predicted", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def predict_with_saved_model(spark: SparkSession, warehouse: str, output_dir: str | None = None) -> DataFrame:
    """Classify every test document with the saved model and replace the
    predictions folder with ``label⇥doc_name⇥predicted⇥score`` lines."""
    model = stored_model(load_saved_model(spark, warehouse), fresh_dir(spark, "saved_model"))
    docs = test_documents(spark, warehouse)
    pred = materialize(sc.classify(model, docs, ("doc_id", "label", "doc_name")), fresh_dir(spark, "predictions"))
    sf.save_stage(sf.prediction_lines(pred.where(F.col("predicted").isNotNull())), output_dir or fresh_dir(spark, "output4"))
    return pred.select("doc_id", "label", "predicted", "log_score")


def run_from_folders(
    spark: SparkSession,
    class_count_dir: str,
    token_count_dir: str,
    documents: DataFrame,
    output_dir: str,
    report_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Classify ``documents`` with a model that lies in two folders of count
    files, and report on the predictions.

    The predictions replace the folder ``output_dir`` as lines
    ``label⇥doc_name⇥predicted⇥score``, one for each document, and are read back
    from there, both for the report, a table in ``report_dir``, and for the
    result ``(label, doc_name, predicted, log_score)``. A model without any
    class that has both documents and tokens predicts nothing and saves no line."""
    lines = [read_stage_lines(spark, folder) for folder in (class_count_dir, token_count_dir)]
    model = stored_model(load_model_lines(*lines, quarantine_dir), fresh_dir(spark, "saved_model"))
    predictions = sc.classify(model, documents, ("doc_id", "label", "doc_name")).where("predicted IS NOT NULL")
    sf.save_stage(sf.prediction_lines(predictions), output_dir)
    saved = sf.read_predictions(spark, output_dir)
    ev.classification_report(saved).write.mode("overwrite").parquet(report_dir or fresh_dir(spark, "report"))
    return saved


def evaluate_saved_model_on_test(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report of the saved model's predictions on the test tree."""
    model = stored_model(load_saved_model(spark, warehouse), fresh_dir(spark, "saved_model"))
    return ev.classification_report(sc.classify(model, test_documents(spark, warehouse)))


def classify_incoming_with_saved_model(spark: SparkSession, warehouse: str, output_dir: str | None = None) -> DataFrame:
    """Classify the current version of each incoming document with the saved
    model, writing the predictions as Parquet."""
    model = stored_model(load_saved_model(spark, warehouse), fresh_dir(spark, "saved_model"))
    docs = stored_versions(read_table(spark, warehouse, "incoming_docs")).select("doc_id", "text")
    pred = sc.classify(model, docs, ("doc_id",))
    return materialize(pred, output_dir or fresh_dir(spark, "incoming_predictions"))
