"""Quality rules: repetition, symbols, and divergence from the language.

Two base rules look at one text alone: at least ``MIN_WORDS`` words, and at
most ``MAX_REPEATED_PERCENT`` percent of them inside five-word windows that
occur again in the same text.

The others compare a document with its language. Each document has two
histograms, of character classes and of common words. Summed over all
documents of a language they form the language's reference. A document whose
Jensen-Shannon distance to the reference is too large is rejected; short
texts have noisy histograms and are not judged by them.

Everything is a column expression over the text. Only the histograms, a few
dozen numbers a document, are stored between the two passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.llm.words import word_array
from nbflow.plans.common import fresh_dir, materialize
from nbflow.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# Texts below these lengths are not compared with their language.
MIN_WORDS_FOR_COMPARISON = 80
MAX_CHARACTER_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.24

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "that", "is",
    "der", "die", "und", "das", "zu", "den",
    "le", "et", "les", "des", "une", "de", "la",
    "el", "que", "los", "y", "en",
)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two count histograms of
    equal length. NULL when either of them is empty."""
    total_p = F.aggregate(p, F.lit(0.0), lambda a, x: a + x)
    total_q = F.aggregate(q, F.lit(0.0), lambda a, x: a + x)

    def term(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    def part(x: Column, y: Column) -> Column:
        m = (x + y) / 2
        return (term(x, m) + term(y, m)) / 2

    parts = F.zip_with(p, q, lambda x, y: part(x / total_p, y / total_q))
    divergence = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)
    return F.when((total_p > 0) & (total_q > 0), F.sqrt(F.greatest(divergence, F.lit(0.0))))


def _without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def text_features(documents: DataFrame, carry: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """Counts and histograms of each text.

    Returns the ``carry`` columns, ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words`` and the histograms ``characters`` and
    ``common``. NULL text counts as empty."""
    text = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    base = documents.select(*carry, F.col("text").alias("_text")).select(
        *carry, text.alias("_text"), word_array(text).alias("_words"), lines.alias("_lines")
    )
    w = F.col("_words")
    n = F.size(w)
    starts = F.when(n >= REPEAT_WINDOW, F.sequence(F.lit(0), n - REPEAT_WINDOW))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(REPEAT_WINDOW)]))
    hashed = base.withColumn("_windows", windows).withColumn(
        "_common", F.filter(w, lambda x: x.isin(*COMMON_WORDS))
    )
    h = F.col("_windows")
    # Windows found twice stand side by side once sorted by hash.
    ordered = hashed.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct(h)) < F.size(h),
            F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
        ),
    )
    s = F.col("_sorted")

    def repeated(e: Column, j: Column) -> Column:
        before, after = F.get(s, j - 1)["h"], F.get(s, j + 1)["h"]
        return F.coalesce(e["h"] == before, F.lit(False)) | F.coalesce(e["h"] == after, F.lit(False))

    at = F.sort_array(F.transform(F.filter(s, repeated), lambda e: e["i"]))
    covered = F.aggregate(
        at,
        F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(REPEAT_WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    t, common = F.col("_text"), F.col("_common")
    n_chars = F.length(t)
    word_chars = F.length(F.array_join(w, ""))
    latin, digits = n_chars - _without(t, "[A-Za-z]+"), n_chars - _without(t, "[0-9]+")
    accented = n_chars - _without(t, r"[^\x00-\x7F]+")
    classes = (latin, accented, digits, n_chars - word_chars, word_chars - latin - accented - digits)
    counts = [F.size(common) - F.size(F.array_remove(common, word)) for word in COMMON_WORDS]
    return ordered.select(
        *carry,
        n.cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        (n_chars - _without(t, r"[#*$%&|<>]+")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*[c.cast("double") for c in classes]).alias("characters"),
        F.array(*[c.cast("double") for c in (*counts, n - F.size(common))]).alias("common"),
    )


def language_references(features: DataFrame) -> DataFrame:
    """``(lang, ref_characters, ref_common)``: summed histograms of all
    documents of each language; NULL is a language of its own."""

    def summed(name: str, length: int) -> Column:
        return F.array(*[F.sum(F.col(name)[i]) for i in range(length)]).alias(f"ref_{name}")

    return features.groupBy("lang").agg(summed("characters", 5), summed("common", len(COMMON_WORDS) + 1))


def judge(features: DataFrame) -> DataFrame:
    """Add ``base_failed``, both distances and ``kept`` to ``text_features``."""
    references = language_references(features).withColumnRenamed("lang", "ref_lang")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    rules = [
        F.col("character_distance") > MAX_CHARACTER_DISTANCE,
        F.col("word_distance") > MAX_WORD_DISTANCE,
    ]
    diverges = (F.col("n_words") >= MIN_WORDS_FOR_COMPARISON) & reduce(
        lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules]
    )
    return (
        features.join(references, F.col("lang").eqNullSafe(F.col("ref_lang")))
        .withColumn("character_distance", jensen_shannon(F.col("characters"), F.col("ref_characters")))
        .withColumn("word_distance", jensen_shannon(F.col("common"), F.col("ref_common")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & ~diverges)
        .drop("ref_lang", "ref_characters", "ref_common", "characters", "common")
    )


def quality_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Counts and verdict for every row of the ``documents`` table."""
    docs = read_table(spark, warehouse, "documents")
    features = materialize(text_features(docs), f"{fresh_dir(spark, 'quality')}/features")
    return judge(features).drop("lang")


def filter_documents(documents: DataFrame, work: str | None = None) -> DataFrame:
    """``documents`` without those that the rules reject, columns unchanged.

    Each row is judged by its own text and language, whether or not it has a
    ``doc_id`` or shares it."""
    work = work or fresh_dir(documents.sparkSession, "quality")
    keyed = documents.withColumn("_digest", F.md5(F.coalesce("text", F.lit(""))))
    key = ("doc_id", "lang", "_digest")
    features = materialize(text_features(keyed, key), f"{work}/features")
    rejected = judge(features).where(~F.col("kept")).select(*[F.col(k).alias(f"_rejected_{k}") for k in key]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rejected_{k}")) for k in key])
    return keyed.join(rejected, same, "left_anti").drop("_digest")
