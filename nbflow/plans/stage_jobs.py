"""The staged training / prediction / evaluation run and its stage folders.

A run writes five folders under its run directory:

* ``output1``  document counts            ``label⇥n_docs``
* ``output2``  token counts               ``label⇥token⇥n``
* ``output3``  prepared test documents    ``label⇥doc_name⇥tok tok ... ``
* ``output4``  predictions                ``label⇥doc_name⇥predicted⇥score``
* ``report``   the evaluation report (Parquet)

Each folder is written through Spark's output committer, which publishes the
files only when the whole stage succeeded and then adds a ``_SUCCESS``
marker. A restarted run reuses every stage whose marker exists and rewrites
the others from scratch, so a stop at any point never leaves partial or
doubled rows behind.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.functions.text import token_array
from nbflow.operators import evaluation as ev
from nbflow.operators import model as nb
from nbflow.operators import scoring as sc
from nbflow.sources import stage_files as sf
from nbflow.sources.tables import read_table
from nbflow.plans.common import (
    fresh_dir,
    listed_documents,
    materialize,
    stored_model,
    test_documents,
    training_documents,
)
from nbflow.plans.saved_jobs import load_saved_model

STAGES = ("output1", "output2", "output3", "output4", "report")


def prepared_documents(documents: DataFrame) -> DataFrame:
    """One row per test document: its tokens joined by single spaces."""
    toks = token_array("text")
    return documents.select(
        "doc_id", "label", "doc_name", F.size(toks).cast("long").alias("n_tokens"), F.array_join(toks, " ").alias("text")
    )


def _write_or_reuse(spark: SparkSession, path: str, write, resume: bool) -> None:
    if resume and sf.is_complete(spark, path):
        return
    write(path)


def _write_rows(rows: DataFrame, path: str) -> None:
    sf.replace_folder(rows.sparkSession, path, rows.write.parquet)


def count_class_documents(spark: SparkSession, warehouse: str, output_dir: str | None = None) -> DataFrame:
    """Stage 1: training documents per label, saved as ``label⇥n_docs`` lines."""
    counts = nb.class_doc_counts(training_documents(spark, warehouse, text=False))
    target = output_dir or fresh_dir(spark, "output1")
    sf.save_stage(sf.document_count_lines(counts), target)
    return sf.read_document_counts(spark, target)


def count_class_tokens(spark: SparkSession, warehouse: str, output_dir: str | None = None) -> DataFrame:
    """Stage 2: token occurrences per label, saved as ``label⇥token⇥n`` lines."""
    counts = nb.class_token_counts(training_documents(spark, warehouse))
    target = output_dir or fresh_dir(spark, "output2")
    sf.save_stage(sf.token_count_lines(counts), target)
    return sf.read_token_counts(spark, target)


def prepare_test_documents(spark: SparkSession, warehouse: str, output_dir: str | None = None) -> DataFrame:
    """Stage 3: one row per test document with its tokens; the folder keeps
    the full rows as Parquet (``rows``) and the original line format (``lines``)."""
    prepared = prepared_documents(test_documents(spark, warehouse))
    target = output_dir or fresh_dir(spark, "output3")
    _write_rows(prepared, f"{target}/rows")
    stored = spark.read.parquet(f"{target}/rows")
    sf.save_stage(sf.prepared_document_lines(stored), f"{target}/lines")
    return stored


def save_model(class_counts: DataFrame, token_counts: DataFrame, path: str) -> None:
    """Write a model's ``output1`` and ``output2`` under ``path``. Both replace
    an earlier model at once, so readers never see half of each."""

    def write(folder: str) -> None:
        sf.document_count_lines(class_counts).select("line").write.text(f"{folder}/output1")
        sf.token_count_lines(token_counts).select("line").write.text(f"{folder}/output2")

    sf.replace_folder(class_counts.sparkSession, path, write)


def write_stage_tsv(spark: SparkSession, warehouse: str, output_dir: str | None = None) -> DataFrame:
    """Export the trained token counts as ``label⇥token⇥n`` lines, replacing
    the target folder, and return the lines as written. A tab or line break
    in a label fails the export before any file is committed."""
    counts = nb.class_token_counts(training_documents(spark, warehouse))
    target = output_dir or fresh_dir(spark, "token_count_tsv")
    sf.save_stage(sf.token_count_lines(counts), target)
    return sf.read_lines(spark, target)


def run_stages(
    spark: SparkSession,
    train_listing: DataFrame,
    test_listing: DataFrame,
    run_dir: str,
    *,
    resume: bool = True,
    sorted_output: bool = False,
) -> DataFrame:
    """Train, predict and evaluate, writing each stage folder under ``run_dir``.

    Later stages read what earlier ones stored, never the in-memory plans,
    so a stage is computed once and a reused stage behaves exactly like a
    freshly written one. Any failing stage fails the run."""
    counted_docs = listed_documents(train_listing, text=False)
    train_docs = listed_documents(train_listing)
    test_docs = listed_documents(test_listing)
    out = {s: f"{run_dir.rstrip('/')}/{s}" for s in STAGES}

    _write_or_reuse(
        spark,
        out["output1"],
        lambda p: sf.save_stage(sf.document_count_lines(nb.class_doc_counts(counted_docs)), p, sorted_output),
        resume,
    )
    _write_or_reuse(
        spark,
        out["output2"],
        lambda p: sf.save_stage(sf.token_count_lines(nb.class_token_counts(train_docs)), p, sorted_output),
        resume,
    )
    _write_or_reuse(
        spark,
        out["output3"],
        lambda p: _write_rows(prepared_documents(test_docs), p),
        resume,
    )
    counts = nb.NaiveBayesModel(sf.read_document_counts(spark, out["output1"]), sf.read_token_counts(spark, out["output2"]))
    model = replace(counts, terms=materialize(nb.candidate_terms(counts), fresh_dir(spark, "class_terms")))
    prepared = spark.read.parquet(out["output3"])
    _write_or_reuse(
        spark,
        out["output4"],
        lambda p: _write_rows(sc.classify(model, prepared, ("doc_id", "label", "doc_name")), p),
        resume,
    )
    predictions = spark.read.parquet(out["output4"])
    _write_or_reuse(
        spark,
        out["report"],
        lambda p: _write_rows(ev.classification_report(predictions), p),
        resume,
    )
    return spark.read.parquet(out["report"])


def train_predict_evaluate(spark: SparkSession, warehouse: str, run_dir: str | None = None) -> DataFrame:
    """The whole run: train on the training tree, classify the test tree and
    report per-class, macro and micro precision, recall and F1."""
    return run_stages(
        spark,
        read_table(spark, warehouse, "train_files"),
        read_table(spark, warehouse, "test_files"),
        run_dir or fresh_dir(spark, "run"),
        resume=False,
    )


def resume_run(spark: SparkSession, warehouse: str, run_dir: str) -> DataFrame:
    """Finish a stopped run in ``run_dir``: complete stages are reused,
    incomplete ones are rewritten; the result equals an uninterrupted run."""
    return run_stages(
        spark, read_table(spark, warehouse, "train_files"), read_table(spark, warehouse, "test_files"), run_dir, resume=True
    )


def legacy_stage_files(spark: SparkSession, warehouse: str, run_dir: str | None = None) -> DataFrame:
    """Write the four stage folders in the original line formats, sorted by
    key as a single reducer would, for the original readers. Returns the
    lines written, tagged with their stage."""
    target = (run_dir or fresh_dir(spark, "legacy_run")).rstrip("/")
    counted_docs = training_documents(spark, warehouse, text=False)
    train_docs = training_documents(spark, warehouse)
    test_docs = test_documents(spark, warehouse)
    sf.save_stage(sf.document_count_lines(nb.class_doc_counts(counted_docs)), f"{target}/output1", True)
    sf.save_stage(sf.token_count_lines(nb.class_token_counts(train_docs)), f"{target}/output2", True)
    prepared = prepared_documents(test_docs)
    sf.save_stage(sf.prepared_document_lines(prepared), f"{target}/output3", True)
    model = nb.NaiveBayesModel(
        sf.read_document_counts(spark, f"{target}/output1"), sf.read_token_counts(spark, f"{target}/output2")
    )
    pred = sc.classify(model, prepared, ("doc_id", "label", "doc_name")).where(F.col("predicted").isNotNull())
    sf.save_stage(sf.prediction_lines(pred), f"{target}/output4", True)
    parts = [
        sf.read_lines(spark, f"{target}/{s}").select(F.lit(s).alias("stage"), "line")
        for s in ("output1", "output2", "output3", "output4")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def retrain_and_promote_model(spark: SparkSession, warehouse: str, model_dir: str | None = None) -> DataFrame:
    """Train a fresh model and promote it over the saved one only if its
    micro F1 on the test tree is higher (or the saved one's is NaN).
    Promotion writes both count folders (``output1``, ``output2``) under
    ``model_dir``; otherwise nothing is written."""
    saved = load_saved_model(spark, warehouse)
    test_docs = test_documents(spark, warehouse)
    train_docs = training_documents(spark, warehouse)
    fresh = stored_model(nb.train(train_docs), fresh_dir(spark, "candidate_model"))

    def micro_f1(model: nb.NaiveBayesModel) -> float:
        row = ev.micro_average(ev.confusion_counts(sc.classify(model, test_docs))).first()
        return float("nan") if row is None or row["f1"] is None else float(row["f1"])

    current = micro_f1(saved)
    candidate = micro_f1(fresh)
    promoted = (candidate > current) or (current != current and candidate == candidate)
    if promoted:
        save_model(fresh.class_counts, fresh.token_counts, model_dir or fresh_dir(spark, "promoted_model"))
    return spark.createDataFrame(
        [(current, candidate, promoted)], "current_micro_f1 double, candidate_micro_f1 double, promoted boolean"
    )
