"""Multinomial naive Bayes estimation.

The model is two count tables, exactly what the training stages save:

* class counts ``(label, n_docs)``: N_c, training documents per class,
  empty documents included;
* token counts ``(label, token, n)``: n_cw, occurrences of token w in the
  documents of class c, repeats included.

Everything else is derived:

    prior(c)    = N_c / N
    D_c         = T_c + V_c        T_c = sum_w n_cw, V_c = distinct tokens of c
    p(w, c)     = (n_cw + 1) / D_c  (1 / D_c when w was never seen in c)

Smoothing uses each class's *own* vocabulary size, so a token unknown to
every class still costs ln D_c, which favours classes with little text.
Candidates are the classes that have both a class count and at least one
token.

Every operator takes an optional ``key`` column so that many models (one per
cross-validation fold, say) are estimated and applied in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.functions.text import token_array


def _keys(key: str | None) -> list[str]:
    return [key] if key else []


@dataclass(frozen=True)
class NaiveBayesModel:
    """The two count tables of a model, optionally keyed by a model column.

    ``terms`` may hold the model's stored ``candidate_terms``, a row for each
    class, which are otherwise taken from the counts at every use.

    Keyed models that differ little can share one token table: ``seen_count``
    is then a token's count in a class as the model of a document's key has it,
    an expression over that key and the columns of ``token_counts``, and
    ``terms`` are given by key."""

    class_counts: DataFrame
    token_counts: DataFrame
    key: str | None = None
    terms: DataFrame | None = None
    seen_count: Column | None = None

    def save(self, path: str) -> None:
        """Write both tables as Parquet under ``path`` (replacing them)."""
        self.class_counts.write.mode("overwrite").parquet(f"{path}/class_counts")
        self.token_counts.write.mode("overwrite").parquet(f"{path}/token_counts")

    @staticmethod
    def load(spark: SparkSession, path: str, key: str | None = None) -> NaiveBayesModel:
        return NaiveBayesModel(
            spark.read.parquet(f"{path}/class_counts"), spark.read.parquet(f"{path}/token_counts"), key
        )


def token_occurrences(documents: DataFrame, carry: tuple[str, ...] = ("doc_id", "label")) -> DataFrame:
    """One row per token occurrence of each document, in any order."""
    return documents.select(*carry, F.explode(token_array("text")).alias("token"))


def listed_tokens(documents: DataFrame, carry: tuple[str, ...] = ("doc_id", "label")) -> DataFrame:
    """``(carry..., n_tokens, token, tf)``: each token occurrence with tf 1, and
    one row with a NULL token and tf 0, which stands for the document itself.
    Nothing is shuffled."""
    toks = documents.select(*carry, token_array("text").alias("toks"))
    itself = F.array(F.lit(None).cast("string"))
    rows = toks.select(
        *carry, F.size("toks").cast("long").alias("n_tokens"), F.explode(F.concat("toks", itself)).alias("token")
    )
    return rows.withColumn("tf", F.col("token").isNotNull().cast("long"))


def token_frequencies(documents: DataFrame, carry: tuple[str, ...] = ("doc_id", "label")) -> DataFrame:
    """``(carry..., n_tokens, token, tf)``: distinct tokens of each document
    with their counts, and one row with a NULL token and tf 0, which stands for
    the document itself.

    Tokens are counted within their own row, as runs of the sorted tokens, so a
    task holds one document at a time however many it gets. Texts are shuffled,
    not their tokens, which spreads a listing that lies in few parts."""
    texts = documents.select(*carry, "text").repartition(*carry)
    toks = texts.select(*carry, F.sort_array(token_array("text")).alias("_toks"))
    toks = toks.withColumn("n_tokens", F.size("_toks").cast("long"))

    def if_first(token: Column, i: Column) -> Column:
        return F.when((i == 0) | (token != F.get("_toks", i - 1)), i)

    starts = toks.select("*", F.filter(F.transform("_toks", if_first), lambda i: i.isNotNull()).alias("_starts"))

    def counted(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("_starts", i + 1), F.col("n_tokens"))
        return F.struct(F.get("_toks", start).alias("token"), (end - start).cast("long").alias("tf"))

    itself = F.array(F.struct(F.lit(None).cast("string").alias("token"), F.lit(0).cast("long").alias("tf")))
    counts = F.concat(F.transform("_starts", counted), itself)
    return starts.select(*carry, "n_tokens", F.inline(counts))


def class_doc_counts(documents: DataFrame, key: str | None = None) -> DataFrame:
    """N_c: documents per label (NULL labels left out)."""
    return (
        documents.where(F.col("label").isNotNull())
        .groupBy(*_keys(key), "label")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )


def class_token_counts(documents: DataFrame, key: str | None = None) -> DataFrame:
    """n_cw: token occurrences per (label, token), partial then final sum."""
    occ = token_occurrences(documents.where(F.col("label").isNotNull()), (*_keys(key), "label"))
    return occ.groupBy(*_keys(key), "label", "token").agg(F.count(F.lit(1)).alias("n"))


def train_frequencies(tf: DataFrame, doc_cols: tuple[str, ...], key: str | None = None) -> NaiveBayesModel:
    """Estimate a model from stored per-document token counts
    (``token_frequencies`` output carrying ``label`` and ``doc_cols``)."""
    ks = _keys(key)
    labelled = tf.where(F.col("label").isNotNull())
    docs = labelled.where(F.col("token").isNull()).select(*ks, *doc_cols, "label").distinct()
    class_counts = docs.groupBy(*ks, "label").agg(F.count(F.lit(1)).alias("n_docs"))
    token_counts = (
        labelled.where(F.col("token").isNotNull())
        .groupBy(*ks, "label", "token")
        .agg(F.sum("tf").cast("long").alias("n"))
    )
    return NaiveBayesModel(class_counts, token_counts, key)


def train(documents: DataFrame, key: str | None = None) -> NaiveBayesModel:
    """Estimate a model from ``(label, text)`` documents."""
    return NaiveBayesModel(class_doc_counts(documents, key), class_token_counts(documents, key), key)


def _with_totals(df: DataFrame, key: str | None, col: str, total: str) -> DataFrame:
    """Attach the sum of ``col`` over the table (or per key) as ``total``."""
    if key is None:
        return df.withColumn(total, df.agg(F.sum(col)).scalar())
    sums = df.groupBy(key).agg(F.sum(col).alias(total))
    return df.join(sums, key)


def class_priors(class_counts: DataFrame, key: str | None = None) -> DataFrame:
    """``(label, n_docs, prior)`` with prior = N_c / N, unsmoothed."""
    out = _with_totals(class_counts, key, "n_docs", "n_total")
    return out.select(
        *_keys(key),
        "label",
        "n_docs",
        F.try_divide(F.col("n_docs").cast("double"), F.col("n_total").cast("double")).alias("prior"),
    )


def class_denominators(token_counts: DataFrame, key: str | None = None) -> DataFrame:
    """``(label, n_tokens, vocab_size, denominator)``: T_c, V_c and D_c.
    Labels without tokens have no row."""
    return (
        token_counts.groupBy(*_keys(key), "label")
        .agg(F.sum("n").cast("long").alias("n_tokens"), F.count(F.lit(1)).alias("vocab_size"))
        .withColumn("denominator", F.col("n_tokens") + F.col("vocab_size"))
    )


def token_likelihoods(token_counts: DataFrame, key: str | None = None) -> DataFrame:
    """``(label, token, likelihood)`` = (n_cw + 1) / D_c for each seen pair.

    The per-label denominators are a tiny table; Spark broadcasts it when its
    runtime size is under the broadcast threshold."""
    den = class_denominators(token_counts, key).select(*_keys(key), "label", "denominator")
    return token_counts.join(den, [*_keys(key), "label"]).select(
        *_keys(key), "label", "token", ((F.col("n") + 1) / F.col("denominator")).alias("likelihood")
    )


def unseen_likelihoods(token_counts: DataFrame, key: str | None = None) -> DataFrame:
    """``(label, unseen_likelihood)`` = 1 / D_c, charged to unseen tokens."""
    return class_denominators(token_counts, key).select(
        *_keys(key), "label", (F.lit(1.0) / F.col("denominator")).alias("unseen_likelihood")
    )


def class_terms(class_counts: DataFrame, denominators: DataFrame, key: str | None = None) -> DataFrame:
    """Per candidate class: ``(candidate, log_prior, log_denominator)``, from
    the document count and the smoothing denominator of each label.

    N sums every class count, including classes without tokens; only classes
    with both a count and tokens are candidates."""
    return class_priors(class_counts, key).join(denominators, [*_keys(key), "label"]).select(
        *_keys(key),
        F.col("label").alias("candidate"),
        # A class saved with zero documents can never win: ln 0 = -infinity.
        F.when(F.col("prior") > 0, F.ln("prior")).otherwise(F.lit(float("-inf"))).alias("log_prior"),
        F.ln("denominator").alias("log_denominator"),
    )


def candidate_terms(model: NaiveBayesModel) -> DataFrame:
    """The ``class_terms`` of a model."""
    if model.terms is not None:
        return model.terms
    return class_terms(model.class_counts, class_denominators(model.token_counts, model.key), model.key)


def numbered_models(class_counts: DataFrame, token_counts: DataFrame, key: str, models: int) -> NaiveBayesModel:
    """Models with the keys 0 to ``models`` - 1 that share one token table.

    ``class_counts`` are given by key. ``token_counts`` has a row for each label
    and token, with its count in model i as column ``n<i>``."""
    numbers = range(models)
    sums = token_counts.groupBy("label").agg(
        *[(F.sum(f"n{i}") + F.count_if(F.col(f"n{i}") > 0)).cast("long").alias(f"d{i}") for i in numbers]
    )
    by_key = F.array(*[F.struct(F.lit(i).alias(key), F.col(f"d{i}").alias("denominator")) for i in numbers])
    denominators = sums.select("label", F.inline(by_key)).where(F.col("denominator") > 0)
    count = F.coalesce(*[F.when(F.col(key) == i, F.col(f"n{i}")) for i in numbers])
    return NaiveBayesModel(class_counts, token_counts, key, class_terms(class_counts, denominators, key), count)


def leave_one_out(per_fold: NaiveBayesModel, folds: int) -> NaiveBayesModel:
    """Models for the folds 0 to ``folds`` - 1, each trained on all others.

    ``per_fold`` holds the counts of each fold by itself."""
    key = per_fold.key
    left = [F.coalesce(F.sum(F.when(F.col(key) != i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in range(folds)]
    totals = per_fold.token_counts.groupBy("label", "token").agg(F.sum("n").alias("n"), *left)
    others = F.explode(F.array_remove(F.array(*[F.lit(f) for f in range(folds)]), F.col(key))).alias(key)
    class_counts = per_fold.class_counts.select(others, "label", "n_docs").groupBy(key, "label")
    return numbered_models(class_counts.agg(F.sum("n_docs").cast("long").alias("n_docs")), totals, key, folds)
