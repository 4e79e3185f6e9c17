"""The incoming document feed.

Each row is one delivery: ``doc_id``, ``sent_at`` (event time), ``received_at``
(arrival), ``channel``, ``text`` and ``known_label``. Delivery is at least
once, and an edited document comes again with a later ``sent_at``. The
*current version* of a document is its row with the latest ``sent_at``, then
the latest ``received_at``, then the smallest text, channel and label in
code-point order with NULL last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nbflow.sources.tables import fresh_dir, materialize

incoming_schema = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("known_label", T.StringType()),
    ]
)

VERSION_COLUMNS = ("doc_id", "sent_at", "received_at", "channel", "text", "known_label", "n_deliveries")


def _split_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A single Parquet file is streamed as its folder filtered to its name."""
    path = path.rstrip("/")
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(place) and store.getFileStatus(place).isFile():
        folder, _, name = path.rpartition("/")
        return folder, name
    return path, None


def read_incoming(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed as a batch table."""
    return spark.read.schema(incoming_schema).parquet(path)


def read_incoming_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the feed as a stream of Parquet files arriving in ``path``."""
    folder, name = _split_location(spark, path)
    reader = spark.readStream.schema(incoming_schema)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def version_order_key() -> Column:
    """A struct whose *minimum* is the current version."""
    names = ("text", "channel", "known_label")
    texts = [c for n in names for c in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))]
    return F.struct(
        (-F.unix_micros("sent_at")).alias("neg_sent"),
        (-F.unix_micros("received_at")).alias("neg_received"),
        *texts,
        "sent_at",
        "received_at",
    )


def deliveries(feed: DataFrame) -> DataFrame:
    """``(doc_id, version, n_deliveries)`` of each row, ready to be merged: the
    smallest ``version`` is the current one, and deliveries add up."""
    return feed.select("doc_id", version_order_key().alias("version"), F.lit(1).cast("long").alias("n_deliveries"))


def current_versions(feed: DataFrame) -> DataFrame:
    """One row per doc_id: its current version plus ``n_deliveries``.

    A single aggregation with map-side combine, so a document delivered
    very many times never lands whole in one task before being reduced."""
    merged = deliveries(feed).groupBy("doc_id").agg(
        F.min("version").alias("version"), F.sum("n_deliveries").alias("n_deliveries")
    )
    return merged.select("doc_id", "version.*", "n_deliveries").select(*VERSION_COLUMNS)


def stored_versions(feed: DataFrame) -> DataFrame:
    """``current_versions``, stored. Finding them sorts and shuffles whole texts,
    so steps that read them more than once start from here."""
    return materialize(current_versions(feed), fresh_dir(feed.sparkSession, "current_versions"))
