"""One-vs-rest evaluation of predictions.

Labels are the distinct union of true and predicted labels (rows with a NULL
true label are left out). A hit adds a true positive; a miss adds a false
negative to the true label and a false positive to the predicted one.
There are no true negatives.

    precision = tp / (tp + fp)     recall = tp / (tp + fn)
    f1        = 2PR / (P + R)

0/0 and anything involving NaN give NaN. The macro average is the plain
mean of the class values, so one undefined class makes it NaN; the micro
average applies the same formulas to the summed counts.

Every operator takes ``by`` grouping columns (run, fold, subtree, ...) and
evaluates each group on its own, in one pass for all groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nbflow.functions.metrics import f1_score, nan, nan_ratio


def confusion_counts(
    predictions: DataFrame, by: tuple[str, ...] = (), label: str = "label", predicted: str = "predicted"
) -> DataFrame:
    """``(by..., label, tp, fp, fn)`` with map-side partial sums."""
    rows = predictions.where(F.col(label).isNotNull())
    hit = (F.col(label) == F.col(predicted)) & F.col(predicted).isNotNull()
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    sides = F.array(
        F.struct(
            F.col(label).alias("lab"),
            F.when(hit, one).otherwise(zero).alias("tp"),
            zero.alias("fp"),
            F.when(hit, zero).otherwise(one).alias("fn"),
        ),
        F.struct(
            F.col(predicted).alias("lab"),
            zero.alias("tp"),
            F.when(hit, zero).otherwise(one).alias("fp"),
            zero.alias("fn"),
        ),
    )
    return (
        rows.select(*by, F.inline(sides))
        .where(F.col("lab").isNotNull())
        .groupBy(*by, F.col("lab").alias("label"))
        .agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    )


def confusion_matrix(
    predictions: DataFrame, by: tuple[str, ...] = (), label: str = "label", predicted: str = "predicted"
) -> DataFrame:
    """``(by..., label, predicted, n)`` for the pairs that occur."""
    return (
        predictions.groupBy(*by, F.col(label).alias("label"), F.col(predicted).alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_metrics(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(by..., label, tp, fp, fn, precision, recall, f1)``."""
    p = nan_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = nan_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(*by, "label", "tp", "fp", "fn", p.alias("precision"), r.alias("recall")).withColumn(
        "f1", f1_score(F.col("precision"), F.col("recall"))
    )


def macro_average(metrics: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Plain means of the class precision, recall and F1 (NaN spreads)."""
    return metrics.groupBy(*by).agg(
        *[F.coalesce(F.avg(m), nan()).alias(m) for m in ("precision", "recall", "f1")]
    )


def micro_average(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Precision, recall and F1 of the summed tp, fp and fn."""
    sums = counts.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tp", "fp", "fn")])
    return class_metrics(sums.withColumn("label", F.lit(None).cast("string")), by).select(
        *by, "precision", "recall", "f1"
    )


def classification_report(
    predictions: DataFrame, by: tuple[str, ...] = (), label: str = "label", predicted: str = "predicted"
) -> DataFrame:
    """``(by..., scope, label, precision, recall, f1)``: one 'class' row per
    label, then a 'macro' and a 'micro' row (label NULL) per group."""
    counts = confusion_counts(predictions, by, label, predicted)
    metrics = class_metrics(counts, by)
    cls = metrics.select(*by, F.lit("class").alias("scope"), "label", "precision", "recall", "f1")
    none = F.lit(None).cast("string").alias("label")
    macro = macro_average(metrics, by).select(*by, F.lit("macro").alias("scope"), none, "precision", "recall", "f1")
    micro = micro_average(counts, by).select(*by, F.lit("micro").alias("scope"), none, "precision", "recall", "f1")
    return cls.unionByName(macro).unionByName(micro)
