"""Jobs that derive tables from a trained model or change its counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nbflow.functions.text import path_segment
from nbflow.operators import model as nb
from nbflow.operators.sketches import heavy_hitters
from nbflow.plans.common import fresh_dir, training_documents
from nbflow.plans.saved_jobs import load_saved_model
from nbflow.plans.stage_jobs import save_model
from nbflow.sources import stage_files as sf
from nbflow.sources.incoming import current_versions
from nbflow.sources.tables import read_table

# Files listed at or after this instant are the "new" files of an incremental update.
INCREMENT_CUTOFF = "2026-07-01 00:00:00"


def class_priors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Share of training documents per label (empty documents included)."""
    return nb.class_priors(nb.class_doc_counts(training_documents(spark, warehouse, text=False)))


def class_token_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Occurrences of each token per training label."""
    return nb.class_token_counts(training_documents(spark, warehouse))


def class_denominators(spark: SparkSession, warehouse: str) -> DataFrame:
    """T_c, V_c and the smoothing denominator D_c = T_c + V_c per label."""
    return nb.class_denominators(class_token_counts(spark, warehouse))


def token_likelihoods(spark: SparkSession, warehouse: str) -> DataFrame:
    """(n_cw + 1) / D_c for every seen (label, token)."""
    return nb.token_likelihoods(class_token_counts(spark, warehouse))


def unseen_likelihoods(spark: SparkSession, warehouse: str) -> DataFrame:
    """1 / D_c, the likelihood of a token never seen in the label."""
    return nb.unseen_likelihoods(class_token_counts(spark, warehouse))


def top_tokens(token_counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent tokens per label (ties by token). The rank limit
    runs before the shuffle, so a huge label never lands whole in one task."""
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("token").asc())
    ranked = token_counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("label", "rank", "token", "n")


def top_tokens_per_class(spark: SparkSession, warehouse: str) -> DataFrame:
    """The 20 most frequent tokens of each training label."""
    return top_tokens(class_token_counts(spark, warehouse))


def informative_tokens(token_counts: DataFrame, k: int = 20) -> DataFrame:
    """Per label, the k tokens with the highest weight ln p - ln q, where
    p = (n_cw + 1) / D_c and q = (m_w + 1) / (M + U) is the same estimate over
    all other labels: m_w their count of w, M their occurrences and U their
    distinct tokens.

    U for label c is the global vocabulary minus the tokens found only in c,
    so no table of label pairs is built."""
    per_token = token_counts.groupBy("token").agg(
        F.sum("n").alias("n_all"), F.count(F.lit(1)).alias("n_labels")
    )
    den = nb.class_denominators(token_counts)
    global_vocab = per_token.agg(F.count(F.lit(1))).scalar()
    total = den.agg(F.sum("n_tokens")).scalar()
    only_here = (
        token_counts.join(per_token.where(F.col("n_labels") == 1), "token", "left_semi")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_exclusive"))
    )
    per_label = den.join(only_here, "label", "left").fillna(0, ["n_exclusive"]).select(
        "label",
        "denominator",
        (total - F.col("n_tokens")).alias("m_total"),
        (global_vocab - F.col("n_exclusive")).alias("u_vocab"),
    )
    w = (
        token_counts.join(per_token.select("token", "n_all"), "token")
        .join(per_label, "label")
        .select(
            "label",
            "token",
            (
                F.ln((F.col("n") + 1) / F.col("denominator"))
                - F.ln((F.col("n_all") - F.col("n") + 1) / (F.col("m_total") + F.col("u_vocab")))
            ).alias("weight"),
        )
    )
    # Mathematically equal weights can differ in the last bit; rank on a
    # rounded weight so that such ties fall to the token order.
    win = Window.partitionBy("label").orderBy(F.round("weight", 10).desc(), F.col("token").asc())
    return w.withColumn("rank", F.row_number().over(win)).where(F.col("rank") <= k).select(
        "label", "rank", "token", "weight"
    )


def most_informative_tokens(spark: SparkSession, warehouse: str) -> DataFrame:
    """Tokens that most favour each label over all the other labels."""
    return informative_tokens(class_token_counts(spark, warehouse))


def vocabulary_overlap(token_counts: DataFrame) -> DataFrame:
    """Shared distinct tokens and Jaccard index of every two labels.

    Tokens are first grouped by the exact set of labels that use them, so
    label pairs are emitted once per distinct label set, not once per token.
    Pairs sharing nothing get shared = 0."""
    sets = token_counts.groupBy("token").agg(F.array_sort(F.collect_set("label")).alias("labels"))
    by_set = sets.groupBy("labels").agg(F.count(F.lit(1)).alias("n_tokens"))
    a = by_set.select("labels", "n_tokens", F.posexplode("labels").alias("ia", "label_a"))
    pairs = a.select(
        "label_a",
        F.explode(F.slice("labels", F.col("ia") + 2, F.size("labels"))).alias("label_b"),
        "n_tokens",
    )
    shared = pairs.groupBy("label_a", "label_b").agg(F.sum("n_tokens").alias("shared"))
    vocab = nb.class_denominators(token_counts).select("label", "vocab_size")
    every = vocab.select(F.col("label").alias("label_a")).withColumn("every", vocab.agg(F.collect_set("label")).scalar())
    all_pairs = every.select("label_a", F.explode("every").alias("label_b")).where(F.col("label_a") < F.col("label_b"))
    va = vocab.select(F.col("label").alias("label_a"), F.col("vocab_size").alias("va"))
    vb = vocab.select(F.col("label").alias("label_b"), F.col("vocab_size").alias("vb"))
    out = all_pairs.join(shared, ["label_a", "label_b"], "left").fillna(0, ["shared"])
    out = out.join(va, "label_a").join(vb, "label_b")
    return out.select(
        "label_a",
        "label_b",
        F.col("shared").cast("long").alias("shared"),
        (F.col("shared") / (F.col("va") + F.col("vb") - F.col("shared"))).alias("jaccard"),
    )


def class_token_overlap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Vocabulary overlap of every two training labels."""
    return vocabulary_overlap(class_token_counts(spark, warehouse))


def approx_vocabulary_size(spark: SparkSession, warehouse: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of each training label's distinct tokens; about
    49 KB of registers per label whatever its size."""
    occ = nb.token_occurrences(training_documents(spark, warehouse), ("label",))
    return occ.groupBy("label").agg(F.approx_count_distinct("token", rsd).cast("double").alias("approx_vocab"))


def approx_top_tokens_per_class(spark: SparkSession, warehouse: str) -> DataFrame:
    """Heavy-hitter tokens of each training label, one pass, bounded memory."""
    occ = nb.token_occurrences(training_documents(spark, warehouse), ("label",))
    return heavy_hitters(occ)


def _new_documents(spark: SparkSession, warehouse: str, cutoff: str, text: bool = True) -> DataFrame:
    """Training documents listed at or after the cutoff, a time in UTC."""
    since = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    docs = training_documents(spark, warehouse, keep=("listed_at",), text=text)
    return docs.where(F.unix_micros("listed_at") >= int(since.timestamp() * 1_000_000))


def merge_counts(saved: DataFrame, delta: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``delta`` to ``saved`` per key: an aggregation over the union, so
    it is one shuffle whatever the overlap."""
    return saved.select(*keys, value).unionByName(delta.select(*keys, value)).groupBy(*keys).agg(
        F.sum(value).cast("long").alias(value)
    )


def update_class_counts_incrementally(
    spark: SparkSession, warehouse: str, cutoff: str = INCREMENT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Add the documents of newly listed training files to a saved model's
    document counts, and store the merged counts as the new saved counts."""
    saved = load_saved_model(spark, warehouse).class_counts
    merged = merge_counts(saved, nb.class_doc_counts(_new_documents(spark, warehouse, cutoff, text=False)), ["label"], "n_docs")
    target = out_dir or fresh_dir(spark, "class_counts")
    sf.save_stage(sf.document_count_lines(merged), target)
    return sf.read_document_counts(spark, target)


def update_token_counts_incrementally(
    spark: SparkSession, warehouse: str, cutoff: str = INCREMENT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Add the token counts of newly listed training files to a saved model's
    token counts (new pairs inserted, existing ones increased). The merged
    counts replace the saved ones; the cutoff is recorded beside them."""
    saved = load_saved_model(spark, warehouse).token_counts
    delta = nb.class_token_counts(_new_documents(spark, warehouse, cutoff))
    target = out_dir or fresh_dir(spark, "token_counts")
    sf.save_stage(sf.token_count_lines(merge_counts(saved, delta, ["label", "token"], "n")), f"{target}/counts")
    spark.createDataFrame(
        [(cutoff, dt.datetime.now(dt.timezone.utc).isoformat())], "cutoff string, merged_at string"
    ).write.mode("overwrite").json(f"{target}/cutoff")
    return sf.read_token_counts(spark, f"{target}/counts")


def remove_documents_from_model(
    spark: SparkSession, warehouse: str, subtree: str = "2025a", out_dir: str | None = None
) -> DataFrame:
    """Retract the documents of one training subtree from the model, as if they
    had never been trained on, and return its token counts. Both count tables
    are saved anew; labels and pairs that reach 0 disappear."""
    is_gone = path_segment("doc_id", 4) == subtree
    counted = training_documents(spark, warehouse, text=False)
    lost = nb.class_doc_counts(counted.where(is_gone)).withColumn("n_docs", -F.col("n_docs"))
    classes = merge_counts(nb.class_doc_counts(counted), lost, ["label"], "n_docs").where(F.col("n_docs") > 0)
    docs = training_documents(spark, warehouse)
    full = nb.class_token_counts(docs)
    gone = nb.class_token_counts(docs.where(is_gone)).withColumn("n", -F.col("n"))
    rest = merge_counts(full, gone, ["label", "token"], "n").where(F.col("n") > 0)
    target = (out_dir or fresh_dir(spark, "reduced_model")).rstrip("/")
    save_model(classes, rest, target)
    return sf.read_token_counts(spark, f"{target}/output2")


def fold_feedback_into_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Token counts extended with incoming documents whose true class became
    known (current version of each document, labelled by known_label)."""
    trained = class_token_counts(spark, warehouse)
    known = current_versions(read_table(spark, warehouse, "incoming_docs")).where(F.col("known_label").isNotNull())
    extra = nb.class_token_counts(known.select(F.col("known_label").alias("label"), "text"))
    return merge_counts(trained, extra, ["label", "token"], "n")


def train_as_of(spark: SparkSession, warehouse: str, cutoff: str) -> nb.NaiveBayesModel:
    """A model of the training documents listed before ``cutoff``, a time in UTC."""
    before = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    listed = F.unix_micros("listed_at") < int(before.timestamp() * 1_000_000)
    docs = [training_documents(spark, warehouse, keep=("listed_at",), text=text).where(listed) for text in (False, True)]
    return nb.NaiveBayesModel(nb.class_doc_counts(docs[0]), nb.class_token_counts(docs[1]))


def class_sizes(model: nb.NaiveBayesModel) -> DataFrame:
    """``(label, n_docs, n_tokens)`` of every label with documents."""
    tokens = model.token_counts.groupBy("label").agg(F.sum("n").alias("n_tokens"))
    return model.class_counts.join(tokens, "label", "left").fillna(0, "n_tokens")
