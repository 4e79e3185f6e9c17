"""Shared plumbing of the jobs: the work folder and table inputs.

Jobs read their inputs from a *warehouse* folder holding one Parquet dataset
per table (``train_files``, ``test_files``, ``incoming_docs``,
``model_class_lines``, ``model_token_lines``, ``prediction_lines``). Folders
that jobs write go under the shared folder named by the session's
``spark.checkpoint.dir``, unless the caller passes one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nbflow.operators.model import NaiveBayesModel, candidate_terms, train
from nbflow.sources.corpus import corpus_documents, without_copies
from nbflow.sources.tables import fresh_dir, materialize, read_table


def listed_documents(listing: DataFrame, keep: tuple[str, ...] = (), text: bool = True) -> DataFrame:
    """Documents of a stored listing; the bodies of a large one stay in place."""
    return corpus_documents(without_copies(listing) if text else listing, keep=keep, text=text, copies=not text)


def training_documents(
    spark: SparkSession, warehouse: str, keep: tuple[str, ...] = (), text: bool = True
) -> DataFrame:
    return listed_documents(read_table(spark, warehouse, "train_files"), keep, text)


def test_documents(spark: SparkSession, warehouse: str, keep: tuple[str, ...] = (), text: bool = True) -> DataFrame:
    return listed_documents(read_table(spark, warehouse, "test_files"), keep, text)


def stored_model(model: NaiveBayesModel, path: str) -> NaiveBayesModel:
    """Materialise both count tables of a model under ``path``, and what each
    class adds to a score."""
    counts = replace(
        model,
        class_counts=materialize(model.class_counts, f"{path}/class_counts"),
        token_counts=materialize(model.token_counts, f"{path}/token_counts"),
    )
    return replace(counts, terms=materialize(candidate_terms(counts), f"{path}/terms"))


def trained_model(spark: SparkSession, warehouse: str) -> NaiveBayesModel:
    """Train on the warehouse's training listing and store the model."""
    return stored_model(train(training_documents(spark, warehouse)), fresh_dir(spark, "model"))
