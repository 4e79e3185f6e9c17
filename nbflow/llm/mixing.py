"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words. It is met by complete passes
over the source (epochs) first; what remains is filled with a weighted random
selection in which a document of higher quality is more likely to be taken.
The selection follows Efraimidis and Spirakis: each document draws the key
``-ln(u) / quality`` with u uniform in (0, 1), and documents are taken in key
order until their summed sizes reach the budget. u is a hash of the document
id and the seed, so reruns agree.

No source is ever sorted as a whole. Keys fall into monotone buckets of a few
thousand documents; bucket totals locate the bucket in which the budget runs
out, and only that bucket is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nbflow.llm.words import word_array
from nbflow.plans.common import fresh_dir, materialize
from nbflow.sources.tables import read_table

WEIGHT_CYCLE = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
# Documents per key bucket, on average.
BUCKET_DOCS = 5_000


def text_size(text: Column | str) -> Column:
    """Words in a text; 0 for NULL."""
    return F.size(word_array(text)).cast("long")


def text_quality(text: Column | str) -> Column:
    """Share of letters and white space among a text's characters, at least 0.05."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.coalesce(F.try_divide(plain, F.length(text)), F.lit(0.0)), F.lit(0.05))


def selection_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """``-ln(u) / quality``; smaller keys are taken first. A quality that is
    NULL, NaN or not positive puts the document last."""
    bits = F.xxhash64(doc_id, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))
    u = (bits + F.lit(0.5)) / F.lit(float(1 << 52))
    usable = quality.isNotNull() & ~F.isnan(quality) & (quality > 0)
    return F.when(usable, -F.ln(u) / quality).otherwise(F.lit(float("inf")))


def source_targets(
    sources: DataFrame, weight_cycle: tuple[float, ...] = WEIGHT_CYCLE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Add ``target`` and ``epochs`` to ``(source, source_size, n_docs)``.

    Sources in code-point order, NULL last, weigh ``weight_cycle`` in turn and
    share the summed size of all sources. No target exceeds ``max_epochs``
    times its source's size; the excess goes to the other sources by weight.
    This is water-filling: target = min(cap, weight * level), where the level
    follows from sources ordered by cap / weight."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weight_cycle)
    weighed = (
        sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weight_cycle]), turn))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
    )
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn(
        "level", (F.sum("source_size").over(everything) - full_before) / weight_left
    )
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)
    return (
        levelled.withColumn("final", F.coalesce(level["level"], F.max("fills_at").over(everything)))
        .withColumn("target", F.least("cap", F.col("weight") * F.col("final")))
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long"))
        .select("source", "source_size", "n_docs", "target", "epochs")
    )


def mixing_plan(
    sized: DataFrame, weight_cycle: tuple[float, ...] = WEIGHT_CYCLE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """One row per source that says which of its documents the mix takes.

    ``sized`` has ``doc_id, source, size, key``. Returns ``source,
    source_size, target, epochs, n_buckets, cut_bucket, cut``: every document
    is taken ``epochs`` times, and once more if ``taken_copies`` finds it
    before the cut."""
    sources = sized.groupBy("source").agg(
        F.sum("size").cast("long").alias("source_size"), F.count(F.lit(1)).alias("n_docs")
    )
    targets = source_targets(sources, weight_cycle, max_epochs).withColumn(
        "n_buckets", F.ceil(F.col("n_docs") / BUCKET_DOCS).cast("long")
    )
    rest = (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")
    t = targets.select(F.col("source").alias("of_source"), "n_buckets", rest)
    placed = sized.join(t, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("bucket", key_bucket())
    totals = placed.groupBy("source", "bucket", "rest").agg(F.sum("size").alias("bucket_size"))
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    # The last bucket that starts before the budget runs out is cut in two.
    crossed = (
        totals.withColumn("start", before)
        .where(F.col("start") < F.col("rest"))
        .groupBy("source")
        .agg(F.max(F.struct("bucket", "start", "rest")).alias("c"))
        .select(F.col("source").alias("cut_source"), F.col("c.*"))
        .withColumnRenamed("bucket", "cut_bucket")
    )
    inside = placed.drop("rest").join(
        crossed, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("bucket") == F.col("cut_bucket"))
    )
    running = F.sum("size").over(
        Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    # Take the document that crosses the budget if at least half of it fits.
    cuts = (
        inside.withColumn("middle", F.col("start") + running - F.col("size") / 2)
        .groupBy("cut_source", "cut_bucket")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.struct("key", "doc_id"))).alias("cut"))
    )
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        "source", "source_size", "target", "epochs", "n_buckets", "cut_bucket", "cut"
    )


def key_bucket(row: str = "") -> Column:
    """Bucket of ``key`` among ``n_buckets``; grows with the key."""
    share = F.lit(1.0) - F.exp(-F.col(f"{row}key"))
    n = F.col(f"{row}n_buckets")
    return F.least(F.floor(share * n), n - 1)


def taken_copies(row: str = "") -> Column:
    """Times the mix takes a document, from its ``key``, ``doc_id`` and its
    source's row of the plan (fields of the struct named by ``row``)."""
    bucket, cut_bucket = key_bucket(row), F.col(f"{row}cut_bucket")
    at_cut = (bucket == cut_bucket) & (
        F.struct(F.col(f"{row}key").alias("key"), F.col(f"{row}doc_id").alias("doc_id")) <= F.col(f"{row}cut")
    )
    extra = F.coalesce((bucket < cut_bucket) | at_cut, F.lit(False))
    return F.col(f"{row}epochs") + extra.cast("long")


def mix_documents(documents: DataFrame, seed: int = 0, work: str | None = None) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the
    columns of ``documents`` (``doc_id``, ``source`` and ``text`` among them).

    Texts are never shuffled: the plan has one row per source and joins the
    documents where they are. NULL sources form a source of their own;
    repeated rows are taken together; an empty table gives an empty mix."""
    work = work or fresh_dir(documents.sparkSession, "mix")
    key = selection_key(F.col("doc_id"), text_quality("text"), seed)
    sized = materialize(
        documents.select("doc_id", "source", text_size("text").alias("size"), key.alias("key")), f"{work}/sized"
    )
    plan = materialize(mixing_plan(sized), f"{work}/plan")
    of_source = plan.select(F.col("source").alias("_plan_source"), F.struct("*").alias("_plan"))
    joined = documents.withColumn("_key", key).join(
        of_source, F.col("source").eqNullSafe(F.col("_plan_source"))
    )
    row = F.struct(F.col("_plan.*"), F.col("_key").alias("key"), "doc_id").alias("_row")
    copies = F.sequence(F.lit(1), taken_copies("_row."))
    return (
        joined.select(*documents.columns, row)
        .where(taken_copies("_row.") > 0)
        .select(*documents.columns, F.explode(copies).alias("_copy"))
        .drop("_copy")
    )


def mix_report(spark: SparkSession, warehouse: str, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` of every document
    of the ``documents`` table: how many of its words the mix takes."""
    docs = read_table(spark, warehouse, "documents")
    work = fresh_dir(spark, "mix")
    key = selection_key(F.col("doc_id"), text_quality("text"), seed)
    sized = materialize(
        docs.select("doc_id", "source", text_size("text").alias("size"), key.alias("key")), f"{work}/sized"
    )
    plan = materialize(mixing_plan(sized), f"{work}/plan").withColumnRenamed("source", "plan_source")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * taken_copies()).alias("taken"),
        taken_copies().alias("copies"),
    )
