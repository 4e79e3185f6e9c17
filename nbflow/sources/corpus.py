"""Labelled documents from a class-per-directory file tree.

A tree is seen through its *listing*: one row per file with ``file_id``,
``path`` (``<root>/.../<class>/<name>``), raw ``body`` bytes (NULL when the
file could not be read), ``n_bytes``, ``modified_at`` and ``listed_at``. A
listing may repeat rows (a restarted crawl); a repeated ``file_id`` always
repeats the whole row, so copies are collapsed by ``file_id``.
``listing_from_directory`` builds the same shape straight from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.functions.text import decode_body, doc_name_of, is_hidden_name, label_of, line_array
from nbflow.sources.folders import list_files, read_files
from nbflow.sources.tables import fresh_dir, materialize


def listing_from_directory(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` recursively as a listing table, empty
    files included. Names starting with '_' or '.' are left out. ``file_id`` is
    a hash of the path; ``listed_at`` is the time of the scan."""
    return read_files(list_files(spark, root)).select(
        F.xxhash64("path").alias("file_id"),
        "path",
        "body",
        "n_bytes",
        "modified_at",
        F.current_timestamp().alias("listed_at"),
    )


# A listing with fewer stored bytes for each core is spread over all of them.
SPREAD_BYTES = 32 << 20
# Repeated files that every task holds at most, at 16 bytes each.
MOST_REPEATED = 4_000_000


def without_copies(listing: DataFrame, spread: int = SPREAD_BYTES, most: int = MOST_REPEATED) -> DataFrame:
    """A stored listing with one row per ``file_id``, found without moving bodies.

    A row's address, its place in the stored files, tells the copies apart. Of
    each repeated file the smallest address stays. The repeated files are few,
    so their addresses go to every task.

    Rows are shuffled in two cases. A small listing often lies in a single part,
    and shuffling it lets all cores work on it. And more than ``most`` repeated
    files are too many to hand to every task."""
    spark = listing.sparkSession
    stored = int(str(listing._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if stored < spread * spark.sparkContext.defaultParallelism:
        return listing.distinct()
    address = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    listed = listing.groupBy("file_id").agg(F.min(address).alias("_kept"), F.count(F.lit(1)).alias("_n"))
    repeated = materialize(listed.where("_n > 1").drop("_n"), fresh_dir(spark, "repeated_files"))
    if repeated.count() > most:
        return listing.distinct()
    rows = listing.withColumn("_address", address).join(F.broadcast(repeated), "file_id", "left")
    return rows.where(F.col("_kept").isNull() | (F.col("_kept") == F.col("_address"))).select(*listing.columns)


def listed_paths(listing: DataFrame) -> DataFrame:
    """Distinct listed paths with their label and document name, hidden and
    unreadable files included; nothing is decoded."""
    return listing.select("path").distinct().select(
        "path", label_of("path").alias("label"), doc_name_of("path").alias("doc_name")
    )


def corpus_documents(
    listing: DataFrame, *, keep: tuple[str, ...] = (), text: bool = True, copies: bool = True
) -> DataFrame:
    """One row per document of a listing.

    Documents are files whose name starts with neither '_' nor '.' and whose
    body was read; copies of a listing row count once. Output columns:
    ``doc_id`` (the full path, so equal class and name in two subtrees stay
    apart), ``file_id``, ``label`` (parent directory, exact), ``doc_name`` and
    ``text`` (UTF-8 with invalid bytes replaced and one BOM dropped), plus any
    listing columns named in ``keep``. With ``text=False`` the body is only
    checked for NULL and never shuffled (enough for counting documents). With
    ``copies=False`` the listing is known to have none (``without_copies``), and
    nothing is shuffled at all."""
    readable = listing.where(F.col("body").isNotNull() & ~is_hidden_name(doc_name_of("path")))
    rows = readable.select("file_id", "path", *(["body"] if text else []), *keep)
    if copies:
        # Copies repeat the whole row, so a hash distinct over the kept columns
        # equals one row per file_id, without sorting the bodies.
        rows = rows.distinct()
    return rows.select(
        F.col("path").alias("doc_id"),
        "file_id",
        label_of("path").alias("label"),
        doc_name_of("path").alias("doc_name"),
        *([decode_body("body").alias("text")] if text else []),
        *keep,
    )


def corpus_lines(documents: DataFrame) -> DataFrame:
    """One row per line of each document: ``doc_id``, ``label``, ``line_no``
    (1-based) and ``line`` without its line end. Zero-byte files give none."""
    return documents.select(
        "doc_id", "label", F.posexplode(line_array("text")).alias("pos", "line")
    ).select("doc_id", "label", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
