"""Scoring and prediction.

    score(d, c) = ln prior(c) + sum over token occurrences w of d of ln p(w, c)

Written out literally this joins every token occurrence with every class. As
ln(0 + 1) = 0, it equals the sparse form

    score(d, c) = ln prior(c) - L_d ln D_c + sum_{w in d, n_cw > 0} tf_dw ln(n_cw + 1)

where L_d counts all token occurrences of d, known or not. Only seen
(token, class) pairs are joined.

Prediction does not need the scores of all classes either. A class that shares
no token with a document scores a straight line in L_d, and every other class
scores above its line. So the best class is one that shares a token, or lies
on the upper envelope of all lines: a handful of classes however many there
are, found once for a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nbflow.operators.model import (
    NaiveBayesModel,
    _keys,
    candidate_terms,
    class_denominators,
    listed_tokens,
    token_frequencies,
)
from nbflow.sources.tables import fresh_dir, materialize


def _terms(model: NaiveBayesModel) -> Column:
    """All candidate terms as one array, for scores that list every class."""
    return _of_model(candidate_terms(model), model.key)


def _of_model(terms: DataFrame, key: str | None) -> Column:
    """The terms of a document's model as an array column. It is a scalar
    subquery, whose value Spark fetches once and hands to all tasks, so that
    documents need no join to meet it."""
    entry = F.struct("candidate", "log_prior", "log_denominator")
    if key is None:
        return terms.agg(F.collect_list(entry)).scalar()
    by_key = terms.groupBy(F.col(key).cast("string").alias("k")).agg(F.collect_list(entry).alias("terms"))
    models = by_key.agg(F.map_from_entries(F.collect_list(F.struct("k", "terms")))).scalar()
    return F.try_element_at(models, F.col(key).cast("string"))


# Groups of classes whose envelopes are found side by side, then merged.
_ENVELOPE_GROUPS = 64
_LINE = "array<struct<start:double,log_denominator:double,log_prior:double,candidate:string>>"


def _envelope(lines: Column) -> Column:
    """Those of the lines ``log_prior - n * log_denominator`` that are highest
    for some n >= 1, or so close to it that rounding may decide.

    The lines come steepest first. Each new one is the highest from some n on:
    it replaces the lines that only start to lead where it is above them."""

    def height(line: Column, n: Column) -> Column:
        return line["log_prior"] - n * line["log_denominator"]

    def add(found: Column, line: Column) -> Column:
        def stays(old: Column) -> Column:
            old_height = height(old, old["start"])
            return height(line, old["start"]) <= old_height + 1e-9 * (1 + F.abs(old_height))

        kept = F.filter(found, stays)
        last = F.try_element_at(kept, F.lit(-1))
        parallel = last["log_denominator"] == line["log_denominator"]
        meets = (last["log_prior"] - line["log_prior"]) / (last["log_denominator"] - line["log_denominator"])
        start = F.when(last.isNull(), F.lit(1.0)).otherwise(F.greatest(last["start"], meets))
        new = F.struct(start.alias("start"), line["log_denominator"], line["log_prior"], line["candidate"])
        return F.when(parallel, kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(F.sort_array(lines, asc=False), F.array().cast(_LINE), add)


def _leading(terms: DataFrame, ks: list[str]) -> DataFrame:
    """The terms on the envelope, and those of the class that wins documents
    without tokens."""
    # Of classes with one line, the smallest label wins every tie.
    lines = terms.groupBy(*ks, "log_denominator", "log_prior").agg(F.min("candidate").alias("candidate"))
    line = F.struct("log_denominator", "log_prior", "candidate")
    rising = lines.where(F.col("log_prior") > float("-inf"))
    group = F.pmod(F.xxhash64("candidate"), F.lit(_ENVELOPE_GROUPS)).alias("_group")
    for by in ([*ks, group], ks):
        rising = rising.groupBy(*by).agg(_envelope(F.collect_list(line)).alias("lines")).select(*ks, F.inline("lines"))
    empty = lines.groupBy(*ks).agg(
        F.min(F.struct((-F.col("log_prior")).alias("neg"), "candidate", "log_prior", "log_denominator")).alias("b")
    )
    return rising.select(*terms.columns).unionByName(empty.select(*ks, "b.*").select(*terms.columns)).distinct()


def leading_classes(model: NaiveBayesModel, places: int = 1) -> DataFrame:
    """``(candidate, log_prior, log_denominator)`` of the classes that can be
    among the first ``places`` of a document without sharing a token with it.

    Whoever is second is first once the leading classes are gone."""
    ks = _keys(model.key)
    rest = candidate_terms(model)
    found = _leading(rest, ks)
    for _ in range(places - 1):
        rest = rest.join(found.select(*ks, "candidate"), [*ks, "candidate"], "left_anti")
        found = found.unionByName(_leading(rest, ks))
    return found


def score_documents(
    model: NaiveBayesModel,
    documents: DataFrame,
    carry: tuple[str, ...] = ("doc_id", "label"),
) -> DataFrame:
    """``(carry..., candidate, log_score)`` for every document and candidate.

    ``documents`` has a ``text`` column plus the ``carry`` columns (the first
    identifies the document) and, for a keyed model, the key column. Unknown
    tokens cost ln(1/D_c); a document without tokens scores its prior."""
    cols = (*_keys(model.key), *carry)
    return score_frequencies(model, token_frequencies(documents, cols), carry)


def _documents(tf: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """``(cols..., n_tokens)`` of each document, also of one whose rows repeat."""
    return tf.where(F.col("token").isNull()).select(*cols, "n_tokens").distinct()


def score_frequencies(
    model: NaiveBayesModel,
    tf: DataFrame,
    carry: tuple[str, ...] = ("doc_id", "label"),
) -> DataFrame:
    """Scores from per-document token counts, as ``token_frequencies``
    returns them (``carry..., n_tokens, token, tf``; NULL token for a
    document without tokens). Store that table once when it feeds several
    steps, so the text is tokenised only once."""
    cols = (*_keys(model.key), *carry)
    per_doc = _documents(tf, cols).select(*cols, "n_tokens", F.explode(_terms(model)).alias("c"))
    base = per_doc.select(
        *cols,
        F.col("c.candidate").alias("candidate"),
        (F.col("c.log_prior") - F.col("n_tokens") * F.col("c.log_denominator")).alias("part"),
    )
    terms = candidate_terms(model).select(*_keys(model.key), "candidate")
    seen = _seen_parts(model, tf, cols).join(terms, [*_keys(model.key), "candidate"], "left_semi")
    parts = base.unionByName(seen.select(*cols, "candidate", "part"))
    return parts.groupBy(*cols, "candidate").agg(F.sum("part").alias("log_score"))


# Classes whose weights of a token lie in one row, and how many such rows every
# task gets.
_CLASSES_IN_ROW = 32
SENT_ROWS = 200_000


def _weights(model: NaiveBayesModel, numbers: DataFrame) -> DataFrame:
    """``(key, token, _block, _total, _weights)``: what one occurrence of a token
    adds to the score of each class of a block, NULL for classes without it.

    The counts of a token are brought together before they are laid out by class:
    they are few, and a row for all classes of a block is many times as large."""
    ks, pairs, count = _keys(model.key), model.token_counts, F.col("n")
    if model.seen_count is not None:
        pairs = pairs.crossJoin(F.broadcast(candidate_terms(model).select(*ks).distinct()))
        count = model.seen_count
    pairs = pairs.withColumnRenamed("label", "candidate").join(F.broadcast(numbers), "candidate")
    pairs = pairs.select(*ks, "token", "_block", "_slot", count.alias("_count")).where(F.col("_count") > 0)
    weight = F.ln(F.col("_count") + 1)
    each = F.array(*[F.sum(F.when(F.col("_slot") == i, weight)) for i in range(_CLASSES_IN_ROW)])
    together = pairs.repartition(*ks, "token").groupBy(*ks, "token", "_block")
    return together.agg(F.sum("_count").alias("_total"), each.alias("_weights"))


def _meet_rare(words: DataFrame, rare: DataFrame, on: list[str], cols: tuple[str, ...]) -> DataFrame:
    """``words`` with the weights of rare tokens, met by a shuffle.

    That leaves the words of a document in many tasks. They come together again
    before anything is summed, with the weights of only those classes that know
    the token; otherwise each task would hold sums for nearly every document."""
    slots = F.array(*[F.lit(i).cast("byte") for i in range(_CLASSES_IN_ROW)])
    known = F.filter(slots, lambda i: F.get("_weights", i.cast("int")).isNotNull())
    short = rare.select(*on, "_block", known.alias("_slots"), F.array_compact("_weights").alias("_known"))
    met = words.join(short, on).select(*cols, "n_tokens", "_block", "tf", "_slots", "_known").repartition(*cols)
    # A class that is not among the slots has position 0, and so no weight.
    places = [F.array_position("_slots", F.lit(i).cast("byte")).cast("int") - 1 for i in range(_CLASSES_IN_ROW)]
    weights = F.array(*[F.get("_known", place) for place in places])
    return met.select(*cols, "n_tokens", "_block", "tf", weights.alias("_weights"))


def _step() -> Column:
    """How frequent a token is, in steps of a fifth."""
    return F.floor(F.log(1.2, F.col("_total")))


def _least_total(weights: DataFrame, sent: int) -> float:
    """The step from which on tokens are frequent: they have at most ``sent`` rows."""
    least, rows = float("inf"), 0
    for size in weights.groupBy(_step().alias("step")).count().orderBy(F.desc("step")).collect():
        rows += size["count"]
        if rows > sent:
            return least
        least = size["step"]
    return float("-inf")


def _block_sums(
    model: NaiveBayesModel, tf: DataFrame, numbers: DataFrame, cols: tuple[str, ...], sent: int | None = None
) -> DataFrame:
    """``(cols..., n_tokens, _block, _parts)``: for each document and block of
    classes that share tokens, the sum over those tokens for each class of the
    block, NULL for a class that shares none.

    Most tokens of a text are frequent ones, which nearly all classes know. So
    their weights go to every task, and a document is summed up for many classes
    at once before anything is shuffled. Of a model with more than ``sent`` rows
    of weights the rare tokens stay behind; the few documents that have one meet
    it by a shuffle."""
    sent = SENT_ROWS if sent is None else sent
    on = [*_keys(model.key), "token"]
    weights = _weights(model, numbers)
    words = tf.where(F.col("token").isNotNull()).select(*cols, "n_tokens", "token", "tf")
    least = float("-inf")
    if model.seen_count is not None or model.token_counts.count() > sent:
        weights = weights.withColumn("_total", F.sum("_total").over(Window.partitionBy(*on)))
        weights = materialize(weights, fresh_dir(tf.sparkSession, "token_weights"))
        least = _least_total(weights, sent)
    if least == float("-inf"):
        met = words.join(F.broadcast(weights.drop("_total")), on)
    else:
        frequent, rare = [weights.where(c).drop("_total") for c in (_step() >= least, _step() < least)]
        others = words.join(F.broadcast(frequent.select(*on).distinct()), on, "left_anti")
        met = words.join(F.broadcast(frequent), on).select(*cols, "n_tokens", "_block", "tf", "_weights")
        met = met.unionByName(_meet_rare(others, rare, on, cols))
    sums = F.array(*[F.sum(F.col("tf") * F.get("_weights", F.lit(i))) for i in range(_CLASSES_IN_ROW)])
    return met.groupBy(*cols, "n_tokens", "_block").agg(sums.alias("_parts"))


def _class_numbers(model: NaiveBayesModel) -> DataFrame:
    """``(candidate, _block, _slot)``: the place of each class in the rows of weights."""
    number = F.row_number().over(Window.orderBy("candidate")) - 1
    return candidate_terms(model).select("candidate").distinct().withColumn("_number", number).select(
        "candidate",
        F.floor(F.col("_number") / _CLASSES_IN_ROW).alias("_block"),
        (F.col("_number") % _CLASSES_IN_ROW).alias("_slot"),
    )


def _seen_parts(model: NaiveBayesModel, tf: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """``(cols..., n_tokens, candidate, part)``: for each document and class that
    share tokens, the sum over those tokens."""
    numbers = _class_numbers(model)
    parts = _block_sums(model, tf, numbers, cols)
    parts = parts.select(*cols, "n_tokens", "_block", F.posexplode("_parts").alias("_slot", "part"))
    return parts.where(F.col("part").isNotNull()).join(F.broadcast(numbers), ["_block", "_slot"]).select(
        *cols, "n_tokens", "candidate", "part"
    )


def _best(scores: DataFrame, group: list[str]) -> DataFrame:
    """Highest score per group, ties to the smallest candidate (code points)."""
    return scores.groupBy(*group).agg(F.min(F.struct((-F.col("log_score")).alias("neg"), "candidate")).alias("b"))


def predict(scores: DataFrame, carry: tuple[str, ...] = ("doc_id", "label"), key: str | None = None) -> DataFrame:
    """``(carry..., predicted, log_score)``: each document's best candidate."""
    best = _best(scores, [*_keys(key), *carry])
    return best.select(
        *_keys(key), *carry, F.col("b.candidate").alias("predicted"), (-F.col("b.neg")).alias("log_score")
    )


def classify(
    model: NaiveBayesModel, documents: DataFrame, carry: tuple[str, ...] = ("doc_id", "label")
) -> DataFrame:
    """``(carry..., predicted, log_score)`` for every document.

    Every document gets a row; the prediction is NULL only when its model
    has no candidate class at all."""
    return classify_frequencies(model, listed_tokens(documents, (*_keys(model.key), *carry)), carry)


def classify_frequencies(
    model: NaiveBayesModel, tf: DataFrame, carry: tuple[str, ...] = ("doc_id", "label")
) -> DataFrame:
    """``classify`` from stored per-document token counts."""
    cols = (*_keys(model.key), *carry)
    contenders = _contenders(model, tf, cols, 1).select(*cols, F.col("first")[0].alias("b"))
    best = contenders.groupBy(*cols).agg(F.min("b").alias("b"))
    return best.select(*cols, F.col("b.candidate").alias("predicted"), (-F.col("b.neg")).alias("log_score"))


def _contenders(model: NaiveBayesModel, tf: DataFrame, cols: tuple[str, ...], places: int) -> DataFrame:
    """``(cols..., first)``: arrays of ``(neg, candidate)``, smallest first, that
    together hold each document's best ``places`` classes.

    There is a row for each block of classes that a document shares tokens with,
    with the best of them, and one for the document itself with the best of the
    ``leading_classes``, which may name such a class once more, below its true
    score."""
    ks = _keys(model.key)

    def ranked(term: Column, part: Column) -> Column:
        score = term["log_prior"] - F.col("n_tokens") * term["log_denominator"] + part
        return F.struct((-score).alias("neg"), term["candidate"].alias("candidate"))

    def best(found: Column) -> Column:
        return F.slice(F.array_sort(found), 1, places)

    numbers = _class_numbers(model)
    term = F.struct("_slot", "candidate", "log_prior", "log_denominator")
    blocks = candidate_terms(model).join(F.broadcast(numbers), "candidate").groupBy(*ks, "_block").agg(
        F.collect_list(term).alias("_terms")
    )
    sums = _block_sums(model, tf, numbers, cols).join(F.broadcast(blocks), [*ks, "_block"])
    shared = F.filter("_terms", lambda c: F.get("_parts", c["_slot"]).isNotNull())
    seen = sums.select(*cols, best(F.transform(shared, lambda c: ranked(c, F.get("_parts", c["_slot"])))).alias("first"))
    # One row stands for each document. Its model may have no class at all.
    documents = _documents(tf, cols).withColumn("_leading", _of_model(leading_classes(model, places), model.key))
    first = best(F.transform("_leading", lambda c: ranked(c, F.lit(0.0))))
    unshared = documents.select(*cols, F.coalesce(first, F.array(F.lit(None))).alias("first"))
    return unshared.unionByName(seen.where(F.size("first") > 0))


def best_two(
    model: NaiveBayesModel, tf: DataFrame, carry: tuple[str, ...] = ("doc_id", "label")
) -> DataFrame:
    """``(carry..., predicted, runner_up, log_score, margin)`` from per-document
    token counts: the gap between a document's best and second-best class.
    With one candidate, ``runner_up`` and ``margin`` are NULL."""
    cols = (*_keys(model.key), *carry)
    rows = _contenders(model, tf, cols, 2).select(*cols, F.explode("first").alias("c"))
    # A class can be there twice, so the first three hold the best two.
    order = Window.partitionBy(*cols).orderBy(F.col("c").asc_nulls_last())
    top = rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 3)
    found = top.groupBy(*cols).agg(F.array_sort(F.collect_list("c")).alias("c"))
    first = F.try_element_at("c", F.lit(1))
    second = F.try_element_at(F.filter("c", lambda c: c["candidate"] != F.col("c")[0]["candidate"]), F.lit(1))
    pair = found.select(*cols, first.alias("a"), second.alias("b"))
    return pair.select(
        *cols,
        F.col("a.candidate").alias("predicted"),
        F.col("b.candidate").alias("runner_up"),
        (-F.col("a.neg")).alias("log_score"),
        (F.col("b.neg") - F.col("a.neg")).alias("margin"),
    )


def ranked_candidates(scores: DataFrame, k: int, doc: str = "doc_id") -> DataFrame:
    """Candidates ranked per document (higher score first, ties to the
    smaller label), keeping ranks 1..k. Spark applies the rank limit before
    the shuffle, so only k rows per document and task travel."""
    w = Window.partitionBy(doc).orderBy(F.col("log_score").desc(), F.col("candidate").asc())
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k_candidates(scores: DataFrame, k: int = 3) -> DataFrame:
    """``(doc_id, rank, candidate, log_score)`` for the k best candidates."""
    return ranked_candidates(scores, k).select("doc_id", "rank", "candidate", "log_score")


def class_posteriors(scores: DataFrame) -> DataFrame:
    """``(doc_id, candidate, posterior)``: softmax of the log scores per
    document, shifted by the document's best score so nothing underflows to
    0/0 even at scores around -10^5."""
    w = Window.partitionBy("doc_id")
    shifted = scores.withColumn("e", F.exp(F.col("log_score") - F.max("log_score").over(w)))
    return shifted.select("doc_id", "candidate", (F.col("e") / F.sum("e").over(w)).alias("posterior"))


def scores_with_truth(scores: DataFrame) -> DataFrame:
    """Per document: prediction, winning score and the score of its true
    label (NULL when the true label is not a candidate), in one aggregation."""
    best = scores.groupBy("doc_id", "label").agg(
        F.min(F.struct((-F.col("log_score")).alias("neg"), "candidate")).alias("b"),
        F.max(F.when(F.col("candidate") == F.col("label"), F.col("log_score"))).alias("true_score"),
    )
    return best.select(
        "doc_id",
        "label",
        F.col("b.candidate").alias("predicted"),
        (-F.col("b.neg")).alias("log_score"),
        "true_score",
    )


def explain(model: NaiveBayesModel, documents: DataFrame, k: int = 5) -> DataFrame:
    """Explanations of the predictions for ``(doc_id, text)`` documents."""
    return explain_frequencies(model, token_frequencies(documents, ("doc_id",)), k)


def explain_frequencies(model: NaiveBayesModel, doc_tf: DataFrame, k: int = 5) -> DataFrame:
    """``(doc_id, rank, token, tf, contribution)``: per document, the k
    distinct tokens with the largest tf * (ln p(w, winner) - ln p(w, runner-up)),
    ties by token. Documents without tokens or without a runner-up give no rows.

    The likelihoods of each token under the two classes come from two
    equi-joins with the token counts on (class, token); unseen pairs fall
    back to 1 / D_c."""
    margin = best_two(model, doc_tf, ("doc_id",)).where(F.col("runner_up").isNotNull())
    # Rows of a document may repeat.
    tf = doc_tf.where(F.col("token").isNotNull()).groupBy("doc_id", "n_tokens", "token").agg(F.sum("tf").alias("tf"))
    den = class_denominators(model.token_counts).select("label", F.ln("denominator").alias("log_den"))
    logp = model.token_counts.select("label", "token", F.ln(F.col("n") + 1).alias("log_n1"))
    pairs = tf.join(margin.select("doc_id", "predicted", "runner_up"), "doc_id")

    def side(role: str) -> DataFrame:
        return logp.withColumnRenamed("label", role).withColumnRenamed("log_n1", f"log_n1_{role}")

    def den_of(role: str, name: str) -> DataFrame:
        return den.withColumnRenamed("label", role).withColumnRenamed("log_den", name)

    joined = (
        pairs.join(side("predicted"), ["predicted", "token"], "left")
        .join(side("runner_up"), ["runner_up", "token"], "left")
        .join(den_of("predicted", "d_p"), "predicted")
        .join(den_of("runner_up", "d_r"), "runner_up")
    )
    contrib = joined.select(
        "doc_id",
        "token",
        "tf",
        (
            F.col("tf")
            * (
                (F.coalesce("log_n1_predicted", F.lit(0.0)) - F.col("d_p"))
                - (F.coalesce("log_n1_runner_up", F.lit(0.0)) - F.col("d_r"))
            )
        ).alias("contribution"),
    )
    w = Window.partitionBy("doc_id").orderBy(F.col("contribution").desc(), F.col("token").asc())
    return contrib.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "doc_id", "rank", "token", "tf", "contribution"
    )
