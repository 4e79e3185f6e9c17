"""Jobs over the training and test file listings themselves."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nbflow.functions.metrics import nan_ratio
from nbflow.functions.text import doc_name_of, is_hidden_name, label_of, token_array
from nbflow.functions.time import month_start_utc
from nbflow.operators.model import class_doc_counts, token_frequencies
from nbflow.plans.common import fresh_dir, test_documents, training_documents
from nbflow.sources.corpus import corpus_lines, listed_paths
from nbflow.sources.tables import read_table


def scan_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """One labelled row per whole training document: doc_id (path), label,
    doc_name and the decoded text with line ends kept."""
    return training_documents(spark, warehouse).select("doc_id", "label", "doc_name", "text")


def scan_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per line of each training document, tagged with its file and label."""
    return corpus_lines(training_documents(spark, warehouse))


def label_from_path(spark: SparkSession, warehouse: str) -> DataFrame:
    """Label and document name of every distinct listed path of both trees,
    hidden and unreadable files included."""
    out = []
    for split in ("train", "test"):
        paths = listed_paths(read_table(spark, warehouse, f"{split}_files"))
        out.append(paths.select(F.lit(split).alias("split"), "path", "label", "doc_name"))
    return out[0].unionByName(out[1])


def tokenize(spark: SparkSession, warehouse: str) -> DataFrame:
    """Distinct tokens of each test document with their counts."""
    tf = token_frequencies(test_documents(spark, warehouse))
    # A path may be listed as several files.
    counts = tf.where(F.col("token").isNotNull()).groupBy("doc_id", "label", "n_tokens", "token")
    return counts.agg(F.sum("tf").alias("tf")).drop("n_tokens")


def count_class_lines_raw(spark: SparkSession, warehouse: str) -> DataFrame:
    """Whole training lines as keys, as the original line-based stage 2
    counted them: (label, line, n) for every non-empty line."""
    lines = corpus_lines(training_documents(spark, warehouse)).where(F.col("line") != "")
    return lines.groupBy("label", "line").agg(F.count(F.lit(1)).alias("n"))


def file_status(listing: DataFrame, split: str) -> DataFrame:
    """One status per distinct listed file, first that applies: hidden,
    unreadable, empty, invalid_utf8, no_tokens, ok."""
    # Copies repeat the whole row: grouping on it hashes the body instead of
    # sorting it, and counts the listings of each file in the same pass.
    files = listing.groupBy("file_id", "path", "body").agg(F.count(F.lit(1)).alias("n_listings"))
    text = F.make_valid_utf8(F.col("body").cast("string"))
    n_tok = F.size(token_array(F.when(F.startswith(text, F.lit("﻿")), F.substr(text, F.lit(2))).otherwise(text)))
    status = (
        F.when(is_hidden_name(doc_name_of("path")), "hidden")
        .when(F.col("body").isNull(), "unreadable")
        .when(F.length("body") == 0, "empty")
        .when(~F.is_valid_utf8(F.col("body").cast("string")), "invalid_utf8")
        .when(n_tok == 0, "no_tokens")
        .otherwise("ok")
    )
    out = files.select(
        F.lit(split).alias("split"),
        "file_id",
        "path",
        label_of("path").alias("label"),
        "n_listings",
        status.alias("status"),
        n_tok.alias("n_tok"),
        "body",
    )
    return out.withColumn(
        "n_tokens", F.when(F.col("status").isin("ok", "invalid_utf8"), F.col("n_tok")).otherwise(0).cast("long")
    ).drop("n_tok")


def validate_corpus_files(spark: SparkSession, warehouse: str, quarantine_dir: str | None = None) -> DataFrame:
    """Give every listed training and test file one status, and write the
    unreadable and invalid-UTF-8 files to a quarantine table."""
    judged = file_status(read_table(spark, warehouse, "train_files"), "train").unionByName(
        file_status(read_table(spark, warehouse, "test_files"), "test")
    )
    target = quarantine_dir or fresh_dir(spark, "quarantined_files")
    judged.where(F.col("status").isin("unreadable", "invalid_utf8")).write.mode("overwrite").parquet(target)
    return judged.drop("body")


@F.pandas_udf(T.StringType())
def fold_label(labels: pd.Series) -> pd.Series:
    """NFC, then Unicode default lower-casing (applied to distinct labels only)."""
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def label_collision_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Labels that differ only by case or Unicode form: the classifier keeps
    them apart, which usually splits one real class in two."""
    tr = class_doc_counts(training_documents(spark, warehouse, text=False)).withColumnRenamed("n_docs", "n_train")
    te = class_doc_counts(test_documents(spark, warehouse, text=False)).withColumnRenamed("n_docs", "n_test")
    labels = tr.join(te, "label", "full").fillna(0, ["n_train", "n_test"])
    folded = labels.withColumn("folded", fold_label("label"))
    shared = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("n_labels")).where(F.col("n_labels") > 1)
    return folded.join(shared, "folded", "left_semi").select("label", "folded", "n_train", "n_test")


def corpus_class_balance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Training and test documents per label, with each side's share."""
    tr = class_doc_counts(training_documents(spark, warehouse, text=False)).withColumnRenamed("n_docs", "n_train")
    te = class_doc_counts(test_documents(spark, warehouse, text=False)).withColumnRenamed("n_docs", "n_test")
    both = tr.join(te, "label", "full").fillna(0, ["n_train", "n_test"])
    return both.select(
        "label",
        "n_train",
        "n_test",
        nan_ratio(F.col("n_train"), tr.agg(F.sum("n_train")).scalar()).alias("train_share"),
        nan_ratio(F.col("n_test"), te.agg(F.sum("n_test")).scalar()).alias("test_share"),
    )


def cumulative_class_counts_by_month(
    spark: SparkSession, warehouse: str, last_month: str = "2026-12-01"
) -> DataFrame:
    """Documents per label listed by the end of each month, from the label's
    first month to ``last_month``, with the label's share of all documents
    listed by then."""
    docs = training_documents(spark, warehouse, keep=("listed_at",), text=False)
    monthly = docs.groupBy("label", month_start_utc(F.col("listed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_new")
    )
    end = F.to_date(F.lit(last_month))
    first = monthly.groupBy("label").agg(F.min("month").alias("first_month"))
    grid = first.select(
        "label", F.explode(F.sequence("first_month", F.greatest("first_month", end), F.expr("interval 1 month"))).alias("month")
    ).where(F.col("month") <= end)
    filled = grid.join(monthly, ["label", "month"], "left").fillna(0, ["n_new"])
    # Per-label running sums: each window partition is one label's months.
    per_label = filled.withColumn(
        "n_docs",
        F.sum("n_new").over(Window.partitionBy("label").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)),
    )
    # All documents listed by each month: a running sum over the month grid.
    months = monthly.groupBy("month").agg(F.sum("n_new").alias("n_month"))
    all_months = first.agg(F.min("first_month").alias("m0")).select(
        F.explode(F.sequence("m0", end, F.expr("interval 1 month"))).alias("month")
    )
    totals = (
        all_months.join(months, "month", "left")
        .fillna(0, ["n_month"])
        .withColumn(
            "n_all",
            F.sum("n_month").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    return per_label.join(totals.select("month", "n_all"), "month").select(
        "month", "label", F.col("n_docs").cast("long").alias("n_docs"), nan_ratio(F.col("n_docs"), F.col("n_all")).alias("share")
    )


def document_length_quantiles(spark: SparkSession, warehouse: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of document length (tokens)
    per training label, with a bounded sketch per label (rank error at most
    1/accuracy of the label's documents)."""
    docs = training_documents(spark, warehouse).select("label", F.size(token_array("text")).alias("n_tokens"))
    q = docs.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "label", "n_docs", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )
