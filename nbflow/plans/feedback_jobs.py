"""What people and other files say about predictions, fed back into the work:
review of uncertain documents, suspect training files, and known true classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nbflow.functions.time import month_start_utc
from nbflow.operators import model as nb
from nbflow.operators import scoring as sc
from nbflow.plans.common import fresh_dir, materialize, stored_model, trained_model, training_documents
from nbflow.plans.model_jobs import merge_counts
from nbflow.plans.prediction_jobs import folded_frequencies, held_out_predictions, test_frequencies
from nbflow.plans.stage_jobs import save_model
from nbflow.sources.incoming import current_versions, stored_versions
from nbflow.sources.tables import read_table

# Margins are compared, and reported, with so many decimals.
MARGIN_DECIMALS = 4


def margin_thresholds(found: DataFrame, precision: int = 95) -> DataFrame:
    """``(predicted, threshold)``: for each class the smallest margin from which
    on at least ``precision`` percent of its predictions are right.

    ``found`` has ``label, predicted, margin``. Classes that never reach it have
    no row. Margins are counted first and then added up from the top in two
    steps, whole units and the margins within one, so that no task sorts the
    documents of a large class."""
    counts = (
        found.where(F.col("margin").isNotNull())
        .groupBy("predicted", "margin")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("predicted")).alias("right"))
        .withColumn("unit", F.floor("margin"))
    )
    units = counts.groupBy("predicted", "unit").agg(F.sum("n").alias("n"), F.sum("right").alias("right"))
    above = Window.partitionBy("predicted").orderBy(F.desc("unit")).rowsBetween(Window.unboundedPreceding, -1)
    higher = units.select(
        "predicted",
        "unit",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("right").over(above), F.lit(0)).alias("right_above"),
    )
    down = Window.partitionBy("predicted", "unit").orderBy(F.desc("margin"))
    reached = counts.join(higher, ["predicted", "unit"]).select(
        "predicted",
        "margin",
        (F.sum("n").over(down) + F.col("n_above")).alias("n"),
        (F.sum("right").over(down) + F.col("right_above")).alias("right"),
    )
    return reached.where(100 * F.col("right") >= precision * F.col("n")).groupBy("predicted").agg(
        F.min("margin").alias("threshold")
    )


def route_incoming_for_review(
    spark: SparkSession, warehouse: str, precision: int = 95, review_dir: str | None = None
) -> DataFrame:
    """Classify the current version of each incoming document and accept it if
    its margin is one from which on ``precision`` percent of the test documents
    of that class were right. The others are written, with their text, to a
    table for human review."""
    model = trained_model(spark, warehouse)
    margin = F.round("margin", MARGIN_DECIMALS).alias("margin")
    tested = sc.best_two(model, test_frequencies(spark, warehouse)).select("label", "predicted", margin)
    thresholds = materialize(margin_thresholds(tested, precision), fresh_dir(spark, "margin_thresholds"))

    current = stored_versions(read_table(spark, warehouse, "incoming_docs")).select("doc_id", "sent_at", "channel", "text")
    tf = materialize(nb.token_frequencies(current, ("doc_id",)), fresh_dir(spark, "incoming_tokens"))
    found = sc.best_two(model, tf, ("doc_id",)).select("doc_id", "predicted", margin)
    certain = F.coalesce(F.col("margin") >= F.col("threshold"), F.lit(False))
    routed = materialize(
        found.join(thresholds, "predicted", "left").select(
            "doc_id", "predicted", "margin", "threshold", F.when(certain, "accept").otherwise("review").alias("route")
        ),
        fresh_dir(spark, "routed_documents"),
    )
    for_review = routed.where("route = 'review'").drop("route").join(current, "doc_id")
    for_review.write.mode("overwrite").parquet(review_dir or fresh_dir(spark, "documents_for_review"))
    return routed


def retrain_without_suspect_files(
    spark: SparkSession, warehouse: str, folds: int = 5, review_dir: str | None = None
) -> DataFrame:
    """Per label, how test predictions change when suspect training files are
    left out: files with tokens that a model of the other folds gives another
    class. They are written to a review table with both classes.

    The clean model is the full one less the suspects' own counts, so the
    training text is read once."""
    tf = folded_frequencies(spark, warehouse, folds)
    held_out = held_out_predictions(tf, folds)
    with_tokens = tf.where(F.col("token").isNull() & (F.col("n_tokens") > 0)).select("fold", "doc_id", "label")
    suspects = materialize(
        held_out.where(F.col("predicted") != F.col("label"))
        .join(with_tokens, ["fold", "doc_id", "label"], "left_semi")
        .select("fold", "doc_id", "label", "predicted"),
        review_dir or fresh_dir(spark, "suspect_files"),
    )
    full = stored_model(nb.train_frequencies(tf, ("fold", "doc_id")), fresh_dir(spark, "full_model"))
    gone = nb.train_frequencies(tf.join(suspects, ["fold", "doc_id", "label"], "left_semi"), ("fold", "doc_id"))

    def less(counts: DataFrame, lost: DataFrame, keys: list[str], value: str) -> DataFrame:
        return merge_counts(counts, lost.withColumn(value, -F.col(value)), keys, value).where(F.col(value) > 0)

    clean = stored_model(
        nb.NaiveBayesModel(
            less(full.class_counts, gone.class_counts, ["label"], "n_docs"),
            less(full.token_counts, gone.token_counts, ["label", "token"], "n"),
        ),
        fresh_dir(spark, "clean_model"),
    )
    tests = test_frequencies(spark, warehouse)
    none = F.lit(0).cast("long")

    def tally(rows: DataFrame, **counts: F.Column) -> DataFrame:
        names = ("n_train", "n_suspect", "n_test", "n_correct_full", "n_correct_clean")
        return rows.select("label", *[counts.get(name, none).cast("long").alias(name) for name in names])

    def correct(model: nb.NaiveBayesModel) -> DataFrame:
        return sc.classify_frequencies(model, tests).where(F.col("predicted") == F.col("label"))

    one = F.lit(1)
    parts = [
        tally(full.class_counts, n_train=F.col("n_docs")),
        tally(suspects, n_suspect=one),
        tally(tests.where(F.col("token").isNull()).distinct(), n_test=one),
        tally(correct(full), n_correct_full=one),
        tally(correct(clean), n_correct_clean=one),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("label").agg(*[F.sum(c).alias(c) for c in rows.columns[1:]])


def model_by_month(fixed: nb.NaiveBayesModel, feedback: DataFrame) -> nb.NaiveBayesModel:
    """Models for each month of ``feedback``: the fixed one plus the documents of
    all earlier months.

    ``feedback`` holds token counts of labelled documents with their ``month``.
    The models share one token table. It keeps what each month adds to a count,
    so that a document meets the counts of its own time."""
    added = nb.train_frequencies(feedback, ("doc_id",), key="month")
    monthly = added.token_counts.groupBy("label", "token").agg(F.collect_list(F.struct("month", "n")).alias("later"))
    totals = fixed.token_counts.join(monthly, ["label", "token"], "full").select(
        "label", "token", F.coalesce("n", F.lit(0)).alias("n"), "later"
    )
    earlier = F.filter("later", lambda x: x["month"] < F.col("month"))
    count = F.col("n") + F.coalesce(F.aggregate(earlier, F.lit(0).cast("long"), lambda a, x: a + x["n"]), F.lit(0))

    # Changes of each label's counts, from the start (no month) and by month.
    start = F.lit(None).cast("date").alias("month")
    first = F.when(F.col("n") == 0, F.array_min(F.transform("later", lambda x: x["month"])))
    gains = (
        fixed.class_counts.select("label", start, "n_docs", F.lit(0).alias("size"))
        .unionByName(added.class_counts.select("label", "month", "n_docs", F.lit(0).alias("size")))
        .unionByName(totals.select("label", start, F.lit(0).alias("n_docs"), F.col("n").alias("size")))
        .unionByName(added.token_counts.select("label", "month", F.lit(0).alias("n_docs"), F.col("n").alias("size")))
        .unionByName(totals.select("label", first.alias("month"), F.lit(0).alias("n_docs"), F.lit(1).alias("size")))
        .groupBy("label", "month")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("size").alias("size"))
    )
    months = gains.withColumn("months", feedback.agg(F.collect_set("month")).scalar())
    affected = F.filter("months", lambda m: F.col("month").isNull() | (m > F.col("month")))
    so_far = months.select("label", "n_docs", "size", F.explode(affected).alias("as_of"))
    state = so_far.groupBy(F.col("as_of").alias("month"), "label").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("size").alias("denominator")
    )
    counts = state.where("n_docs > 0").select("month", "label", "n_docs")
    sizes = state.where("denominator > 0").select("month", "label", "denominator")
    return nb.NaiveBayesModel(counts, totals, "month", nb.class_terms(counts, sizes, "month"), count)


def replay_monthly_feedback(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per month, how many incoming documents of known class a fixed model gets
    right, and one that has learnt from all earlier months."""
    fixed = trained_model(spark, warehouse)
    known = current_versions(read_table(spark, warehouse, "incoming_docs")).where("known_label IS NOT NULL")
    docs = known.select("doc_id", F.col("known_label").alias("label"), month_start_utc(F.col("sent_at")).alias("month"), "text")
    carry = ("month", "doc_id", "label")
    tf = materialize(nb.token_frequencies(docs, carry), fresh_dir(spark, "feedback_tokens"))
    updated = stored_model(model_by_month(fixed, tf), fresh_dir(spark, "monthly_models"))
    hit = F.count_if(F.col("predicted") == F.col("label"))
    before = sc.classify_frequencies(fixed, tf, carry).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_docs"), hit.alias("n_correct_fixed")
    )
    after = sc.classify_frequencies(updated, tf, carry[1:]).groupBy("month").agg(hit.alias("n_correct_updated"))
    return before.join(after, "month")


def learn_from_unlabelled(
    start: nb.NaiveBayesModel, unlabelled: DataFrame, tests: DataFrame, rounds: int = 10
) -> tuple[nb.NaiveBayesModel, list[tuple[int, int, int]]]:
    """The model after the last round, and ``(round, n_changed, n_correct)``.

    Each round gives every unlabelled document the class that the model before
    predicts, and trains on those in addition to the start. It ends with the first
    round that changes no class, or after ``rounds``. Both tables hold token counts
    by document; unlabelled documents without tokens take no part.

    A model classifies both tables in one pass. The next one differs from it by the
    documents that change class, so only their tokens are counted again."""
    spark = unlabelled.sparkSession
    unlabelled = unlabelled.where("n_tokens > 0")
    carry = ("is_test", "doc_id", "label")

    def side(tf: DataFrame, is_test: bool, label: F.Column) -> DataFrame:
        doc_id = F.col("doc_id").cast("string").alias("doc_id")
        return tf.select(F.lit(is_test).alias("is_test"), doc_id, label.alias("label"), "n_tokens", "token", "tf")

    both = side(tests, True, F.col("label")).unionByName(side(unlabelled, False, F.lit(None).cast("string")))

    def classified(model: nb.NaiveBayesModel) -> tuple[DataFrame, int]:
        found = materialize(sc.classify_frequencies(model, both, carry), fresh_dir(spark, "assigned_classes"))
        assigned = found.where("NOT is_test").select("doc_id", F.col("predicted").alias("new"))
        return assigned, found.where("is_test AND predicted = label").count()

    assigned, correct = classified(start)
    model, report = start, [(0, 0, correct)]
    moved = assigned.withColumn("old", F.lit(None).cast("string"))
    for number in range(1, rounds + 1):
        # Stored, their size is known, so that they are sent to the tokens and not the reverse.
        moved = materialize(moved, fresh_dir(spark, "changed_classes"))
        changed = moved.count()
        if not changed:
            report.append((number, 0, correct))
            break
        sides = F.array(
            F.struct(F.col("old").alias("label"), F.lit(-1).alias("n_docs")),
            F.struct(F.col("new").alias("label"), F.lit(1).alias("n_docs")),
        )
        moves = moved.select("doc_id", F.inline(sides)).where("label IS NOT NULL")
        tokens = unlabelled.where("token IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast("string"))
        gains = tokens.join(moves, "doc_id").select("label", "token", (F.col("tf") * F.col("n_docs")).alias("n"))
        model = stored_model(
            nb.NaiveBayesModel(
                merge_counts(model.class_counts, moves, ["label"], "n_docs"),
                merge_counts(model.token_counts, gains, ["label", "token"], "n").where("n > 0"),
            ),
            fresh_dir(spark, "extended_model"),
        )
        before = assigned.withColumnRenamed("new", "old")
        assigned, correct = classified(model)
        report.append((number, changed, correct))
        moved = assigned.join(before, "doc_id").where("new != old")
    return model, report


def train_with_unlabelled_documents(
    spark: SparkSession, warehouse: str, rounds: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Learn from incoming documents of unknown class, and show what each round
    does to the test predictions. The last model is saved to ``model_dir``."""
    unknown = current_versions(read_table(spark, warehouse, "incoming_docs")).where("known_label IS NULL")
    tf = materialize(nb.token_frequencies(unknown, ("doc_id",)), fresh_dir(spark, "unlabelled_tokens"))
    start, tests = trained_model(spark, warehouse), test_frequencies(spark, warehouse)
    model, report = learn_from_unlabelled(start, tf, tests, rounds)
    save_model(model.class_counts, model.token_counts, model_dir or fresh_dir(spark, "unlabelled_model"))
    return spark.createDataFrame(report, "round int, n_changed long, n_correct long")
