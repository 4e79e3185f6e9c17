"""Batch reports over the incoming document feed and its predictions.

The predictions are those the streaming classifier converges to: one per
document, for its current version, from the model trained on the training
tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.functions.metrics import nan_ratio

from nbflow.functions.time import utc_date
from nbflow.operators import evaluation as ev
from nbflow.operators import model as nb
from nbflow.operators import scoring as sc
from nbflow.plans.common import fresh_dir, materialize, trained_model, training_documents
from nbflow.sources.incoming import current_versions, stored_versions
from nbflow.sources.tables import read_table


def incoming_predictions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Current version of every incoming document with its prediction."""
    model = trained_model(spark, warehouse)
    current = stored_versions(read_table(spark, warehouse, "incoming_docs"))
    pred = sc.classify(model, current.select("doc_id", "text"), ("doc_id",))
    out = current.drop("text").join(pred, "doc_id")
    return materialize(out, fresh_dir(spark, "incoming_predictions"))


def incoming_delivery_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily delivery quality of the feed (by UTC day of arrival): volume,
    distinct documents, late rows (> 1 hour), missing, blank and unlabelled text."""
    feed = read_table(spark, warehouse, "incoming_docs")
    late = (F.unix_micros("received_at") - F.unix_micros("sent_at")) > F.lit(3_600_000_000)
    blank = F.col("text").isNotNull() & F.col("text").rlike(r"^[ \t\n\r\f\x0B]*$")
    return feed.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("doc_id").alias("n_doc_ids"),
        F.sum(late.cast("long")).alias("n_late"),
        F.sum(F.col("text").isNull().cast("long")).alias("n_null_text"),
        F.sum(blank.cast("long")).alias("n_empty_text"),
        F.sum(F.col("known_label").isNull().cast("long")).alias("n_unlabelled"),
    )


def _labelled(spark: SparkSession, warehouse: str) -> DataFrame:
    return incoming_predictions(spark, warehouse).where(F.col("known_label").isNotNull())


def _accuracy(df: DataFrame, group: F.Column, name: str) -> DataFrame:
    hit = (F.col("predicted") == F.col("known_label")).cast("long")
    return df.groupBy(group.alias(name)).agg(
        F.count(F.lit(1)).alias("n_labelled"), F.sum(F.coalesce(hit, F.lit(0))).alias("n_correct")
    ).withColumn("accuracy", nan_ratio(F.col("n_correct"), F.col("n_labelled")))


def per_channel_accuracy(spark: SparkSession, warehouse: str) -> DataFrame:
    """Accuracy of the feed's predictions per delivery channel (NULL is a
    channel of its own), on documents whose true class is known."""
    return _accuracy(_labelled(spark, warehouse), F.col("channel"), "channel")


def daily_online_accuracy(spark: SparkSession, warehouse: str) -> DataFrame:
    """Accuracy of the feed's predictions per UTC day of sending."""
    return _accuracy(_labelled(spark, warehouse), utc_date(F.col("sent_at")), "day")


def evaluate_incoming_feedback(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-class, macro and micro report of the feed's predictions against
    the true classes that became known."""
    return ev.classification_report(_labelled(spark, warehouse), label="known_label")


def prediction_drift_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily share of each predicted class against its training prior."""
    pred = incoming_predictions(spark, warehouse).withColumn("day", utc_date(F.col("sent_at")))
    per = pred.groupBy("day", "predicted").agg(F.count(F.lit(1)).alias("n_docs"))
    per_day = pred.groupBy("day").agg(F.count(F.lit(1)).alias("n_day"))
    priors = nb.class_priors(nb.class_doc_counts(training_documents(spark, warehouse, text=False))).select(
        F.col("label").alias("predicted"), "prior"
    )
    out = per.join(per_day, "day").join(priors, "predicted", "left")
    return out.select(
        "day",
        "predicted",
        "n_docs",
        (F.col("n_docs") / F.col("n_day")).alias("share"),
        "prior",
        F.try_divide(F.col("n_docs") / F.col("n_day"), F.col("prior")).alias("ratio"),
    )


def stream_oov_rate_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily share of incoming token occurrences that no training label has."""
    current = current_versions(read_table(spark, warehouse, "incoming_docs")).withColumn(
        "day", utc_date(F.col("sent_at"))
    )
    vocab = nb.class_token_counts(training_documents(spark, warehouse)).select("token").distinct()
    tf = nb.token_frequencies(current.select("doc_id", "day", "text"), ("doc_id", "day"))
    known = tf.join(vocab.withColumn("known", F.lit(True)), "token", "left")
    per_doc = known.groupBy("doc_id", "day").agg(
        F.sum("tf").alias("n_tokens"),
        F.sum(F.when(F.col("known").isNull() & F.col("token").isNotNull(), F.col("tf")).otherwise(0)).alias("n_unknown"),
    )
    daily = per_doc.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        F.sum("n_unknown").cast("long").alias("n_unknown"),
    )
    return daily.withColumn("rate", F.try_divide(F.col("n_unknown").cast("double"), F.col("n_tokens").cast("double")))
