"""Streaming jobs over the incoming feed.

Each job reads the feed folder as a file stream and keeps its progress in a
checkpoint folder, so it can be stopped and restarted at any time. Run with
``trigger=availableNow`` the job drains what has arrived and stops; the
returned DataFrame reads the job's output table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nbflow.functions.time import month_start_utc, utc_date, utc_hour_start
from nbflow.operators import scoring as sc
from nbflow.operators.model import NaiveBayesModel
from nbflow.plans.common import fresh_dir, trained_model
from nbflow.sources.incoming import (
    VERSION_COLUMNS,
    deliveries,
    read_incoming_stream,
    stored_versions,
    version_order_key,
)
from nbflow.sources.tables import read_table
from nbflow.streaming.upsert import UpsertTable

# Feed rows arriving more than this after they were sent are late.
HOURLY_LATENESS = "2 hours"
_HOURLY_LATENESS_MICROS = 2 * 3_600_000_000


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q
    handle = q.start()
    if trigger_once:
        handle.awaitTermination()
    return handle


def dedupe_incoming_stream(
    spark: SparkSession, feed_path: str, table_path: str, checkpoint: str, trigger_once: bool = True
):
    """Keep an upsert table of the current version of each document."""
    table = UpsertTable(table_path, ("doc_id",), ("n_deliveries",))
    writer = deliveries(read_incoming_stream(spark, feed_path)).writeStream.foreachBatch(table.write_batch)
    return _run(writer, checkpoint, trigger_once), table


def classify_incoming_stream_job(
    spark: SparkSession,
    model: NaiveBayesModel,
    feed_path: str,
    table_path: str,
    checkpoint: str,
    trigger_once: bool = True,
):
    """Keep one up-to-date prediction per document: every batch scores the
    documents delivered in it, and readers see the prediction of each
    document's current version."""
    table = UpsertTable(table_path, ("doc_id",))

    def score_batch(batch: DataFrame, epoch_id: int) -> None:
        current = stored_versions(batch)
        scored = sc.classify(model, current.select("doc_id", "text"), ("doc_id",)).withColumnRenamed("doc_id", "_id")
        rows = current.withColumn("_order", version_order_key()).join(scored, F.col("doc_id").eqNullSafe(F.col("_id")))
        version = F.struct("_order.*", "predicted", "log_score").alias("version")
        table.write_merged(rows.select("doc_id", version), epoch_id)

    writer = read_incoming_stream(spark, feed_path).writeStream.foreachBatch(score_batch)
    return _run(writer, checkpoint, trigger_once), table


_CLASSIFIED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("predicted", T.StringType()),
    ]
)


def hourly_class_volume_job(
    spark: SparkSession, model: NaiveBayesModel, feed_path: str, work_dir: str, drain: bool = True
) -> DataFrame:
    """Distinct documents per event-time hour and predicted class.

    Stage one classifies every on-time delivery from its own text (late rows,
    received more than two hours after sending, are left out) and appends
    ``(doc_id, sent_at, predicted)`` to a folder. Stage two streams that
    folder with a two-hour watermark on ``sent_at``: per hour window it keeps
    each (doc_id, class) once and emits the window's counts once the
    watermark passes its end, so state never outlives the lateness bound.

    With ``drain`` (input known to be complete), windows still open when the
    input ends are closed from the classified rows as well."""
    classified_dir = f"{work_dir}/classified"
    feed = read_incoming_stream(spark, feed_path)
    on_time = feed.where(
        (F.unix_micros("received_at") - F.unix_micros("sent_at")) <= F.lit(_HOURLY_LATENESS_MICROS)
    )

    def classify_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.withColumn("row_id", F.monotonically_increasing_id())
        pred = sc.classify(model, batch.select("row_id", "doc_id", "sent_at", "text"), ("row_id", "doc_id", "sent_at"))
        pred.select("doc_id", "sent_at", "predicted").write.mode("overwrite").parquet(f"{classified_dir}/epoch={epoch_id}")

    _run(on_time.writeStream.foreachBatch(classify_batch), f"{work_dir}/checkpoint_classify")

    counts_dir = f"{work_dir}/counts"
    classified = spark.readStream.schema(_CLASSIFIED).option("recursiveFileLookup", "true").parquet(classified_dir)
    windows = (
        classified.withWatermark("sent_at", HOURLY_LATENESS)
        .withColumn("window_start", utc_hour_start(F.col("sent_at")))
        .dropDuplicatesWithinWatermark(["window_start", "predicted", "doc_id"])
        .groupBy(F.window("sent_at", "1 hour"), "predicted")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .select(F.col("window.start").alias("window_start"), "predicted", "n_docs")
    )
    handle = _run(
        windows.writeStream.outputMode("append").format("parquet").option("path", counts_dir),
        f"{work_dir}/checkpoint_counts",
    )
    emitted = spark.read.schema("window_start timestamp, predicted string, n_docs long").parquet(counts_dir)
    if not drain:
        return emitted
    progress = handle.lastProgress or {}
    watermark = (progress.get("eventTime") or {}).get("watermark")
    rows = spark.read.schema(_CLASSIFIED).option("recursiveFileLookup", "true").parquet(classified_dir)
    hour = utc_hour_start(F.col("sent_at"))
    tail = rows.withColumn("window_start", hour)
    if watermark:
        # Windows the stream has not closed: those ending after the watermark.
        tail = tail.where(
            F.unix_micros("window_start") + F.lit(3_600_000_000) > F.unix_micros(F.lit(watermark).cast("timestamp"))
        )
    open_windows = tail.groupBy("window_start", "predicted").agg(F.count_distinct("doc_id").alias("n_docs"))
    return emitted.unionByName(open_windows)


def distinct_docs_per_day_job(
    spark: SparkSession, feed_path: str, table_path: str, checkpoint: str, log2_registers: int = 16
):
    """Rows and a HyperLogLog estimate of distinct documents per UTC day of
    arrival; state per day is the sketch, evicted a day after the day ends."""
    table = UpsertTable(table_path, ("day",))
    feed = read_incoming_stream(spark, feed_path).withWatermark("received_at", "1 day")
    daily = feed.groupBy(F.window("received_at", "1 day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", F.lit(log2_registers))).cast("double").alias("approx_docs")
    ).select(utc_date(F.col("window.start")).alias("day"), "n_rows", "approx_docs")

    def keep_latest(batch: DataFrame, epoch_id: int) -> None:
        version = F.struct(F.lit(-epoch_id).alias("neg_epoch"), "n_rows", "approx_docs").alias("version")
        table.write_batch(batch.select("day", version), epoch_id)

    writer = daily.writeStream.outputMode("update").foreachBatch(keep_latest)
    return _run(writer, checkpoint), table


def _feed(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/incoming_docs.parquet"


def dedupe_incoming_docs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the feed into an upsert table of current versions."""
    base = fresh_dir(spark, "dedupe_incoming")
    _, table = dedupe_incoming_stream(spark, _feed(warehouse), f"{base}/table", f"{base}/checkpoint")
    return table.read(spark).select(*VERSION_COLUMNS)


def compact_upsert_table(
    spark: SparkSession, warehouse: str, closed_before: dt.date = dt.date(2026, 1, 1)
) -> DataFrame:
    """Load the feed into an upsert table month by month of arrival, and
    compact the table after the last month before ``closed_before`` and at the
    end, so that each document is stored once. Returns the stored rows."""
    feed = read_table(spark, warehouse, "incoming_docs")
    month = month_start_utc(F.col("received_at"))
    months = [r.month for r in feed.select(month.alias("month")).distinct().orderBy("month").collect()]
    table = UpsertTable(f"{fresh_dir(spark, 'compacted')}/table", ("doc_id",), ("n_deliveries",))
    closed = max((i for i, m in enumerate(months) if m and m < closed_before), default=None)
    for number, start in enumerate(months):
        table.write_batch(deliveries(feed.where(month.eqNullSafe(F.lit(start)))), number)
        if number == closed:
            table.compact(spark)
    table.compact(spark)
    return table.read(spark).select(*VERSION_COLUMNS)


def classify_incoming_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the feed through the trained model, one prediction per document."""
    base = fresh_dir(spark, "classify_incoming")
    model = trained_model(spark, warehouse)
    _, table = classify_incoming_stream_job(spark, model, _feed(warehouse), f"{base}/table", f"{base}/checkpoint")
    return table.read(spark).select("doc_id", "sent_at", "predicted", "log_score")


def hourly_class_volume_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Hourly distinct documents per predicted class from the feed stream."""
    model = trained_model(spark, warehouse)
    return hourly_class_volume_job(spark, model, _feed(warehouse), fresh_dir(spark, "hourly_volume"))


def approx_distinct_docs_per_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per arrival day: rows and estimated distinct documents, from the stream."""
    base = fresh_dir(spark, "distinct_per_day")
    _, table = distinct_docs_per_day_job(spark, _feed(warehouse), f"{base}/table", f"{base}/checkpoint")
    return table.read(spark).select("day", "n_rows", "approx_docs")


