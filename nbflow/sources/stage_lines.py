"""Saved stage files, seen line by line.

A stage folder holds tab-separated text part files. Any reader of such a
folder sees a *line table*: ``line_id`` (unique), ``file_path`` and ``line``
(without its line end).
``read_stage_lines`` builds that table from a folder; the functions below
judge each line and turn the good ones into typed rows.

Saved model (document counts ``label⇥n_docs``; token counts
``label⇥token⇥n``) line status, first that applies:

* ``skipped``     the file name starts with '.' or '_' (checksums, markers)
* ``blank``       empty line
* ``bad_fields``  not exactly 2 (class) or 3 (token) fields, or an empty field
* ``bad_count``   last field not a plain decimal integer fitting 64 bits,
                  at least 0 (class) or 1 (token)
* ``duplicate``   identical to a valid line with a smaller line_id
* ``conflict``    same label (or label and token) as another valid line with
                  a different count; every such line
* ``ok``

Prediction lines (``true_label⇥doc_name⇥predicted⇥log_score``) use
``skipped``, ``blank``, ``bad_fields`` (not 4 fields, or an empty one among
the first three), ``bad_score`` (fourth field not a decimal number; NaN and
±Infinity count as numbers), ``duplicate`` (identical to an earlier line of
the same run) and ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nbflow.functions.text import doc_name_of, is_hidden_name

# Whole-field patterns; \z (not $) so that a trailing CR never passes.
_UNSIGNED_INT = r"^[0-9]+\z"
_DECIMAL = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?:NaN|Infinity))\z"

# Hadoop's plain local file system, which does not look for checksum files.
_NO_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_stage_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, file_path, line)``: every line of every file under ``folder``.

    Lines end at LF, CRLF or a lone CR and are otherwise kept as they are,
    quotes, backslashes and NUL characters included; only a byte order mark at
    the very start of a file is dropped. Files whose name starts with '.' or
    '_' are no data, and checksum files that were copied along with a folder are
    not consulted. A large file is read by several tasks. ``line_id`` follows
    the order of the lines within a part of a file."""
    lines = spark.read.options(recursiveFileLookup=True, **_NO_CHECKSUMS).text(folder)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B")).alias("file_path"),
        F.col("value").alias("line"),
    )


def _first_valid_line(lines: DataFrame, part: list[str]) -> DataFrame:
    """Smallest line_id per identical line text within ``part``."""
    return lines.groupBy(*part, "line").agg(F.min("line_id").alias("first_id"))


def saved_model_line_status(class_lines: DataFrame, token_lines: DataFrame) -> DataFrame:
    """Judge every line of a saved model.

    Returns ``line_id, kind ('class'|'token'), file_path, line, status, label,
    token, n``; the parsed fields are set for valid lines only."""

    def parse(lines: DataFrame, kind: str, n_fields: int, min_count: int) -> DataFrame:
        fields = F.split("line", "\t", -1)
        count_field = F.element_at(fields, -1)
        n = F.when(count_field.rlike(_UNSIGNED_INT), count_field.try_cast("bigint"))
        any_empty = F.exists(fields, lambda x: x == F.lit(""))
        status = (
            F.when(is_hidden_name(doc_name_of("file_path")), "skipped")
            .when(F.col("line") == "", "blank")
            .when((F.size(fields) != n_fields) | any_empty, "bad_fields")
            .when(n.isNull() | (n < min_count), "bad_count")
        )
        return lines.select(
            "line_id",
            F.lit(kind).alias("kind"),
            "file_path",
            "line",
            status.alias("status"),
            F.element_at(fields, 1).alias("label"),
            (F.element_at(fields, 2) if n_fields == 3 else F.lit(None).cast("string")).alias("token"),
            n.alias("n"),
        )

    judged = parse(class_lines, "class", 2, 0).unionByName(parse(token_lines, "token", 3, 1))
    valid = judged.where(F.col("status").isNull())
    first = _first_valid_line(valid, ["kind"])
    # Distinct counts per key among valid lines; more than one is a conflict.
    # Fields are never empty on valid lines, so '' stands for "no token".
    keyed = valid.withColumn("token_key", F.coalesce("token", F.lit("")))
    counts = (
        keyed.groupBy("kind", "label", "token_key")
        .agg(F.count_distinct("n").alias("n_counts"))
        .where(F.col("n_counts") > 1)
    )
    judged_valid = (
        keyed.join(first, ["kind", "line"], "left")
        .join(counts, ["kind", "label", "token_key"], "left")
        .select(
            "line_id",
            "kind",
            "file_path",
            "line",
            F.when(F.col("line_id") != F.col("first_id"), "duplicate")
            .when(F.col("n_counts").isNotNull(), "conflict")
            .otherwise("ok")
            .alias("status"),
            "label",
            "token",
            "n",
        )
    )
    invalid = judged.where(F.col("status").isNotNull()).select(
        "line_id",
        "kind",
        "file_path",
        "line",
        "status",
        *[F.lit(None).cast(t).alias(c) for c, t in (("label", "string"), ("token", "string"), ("n", "bigint"))],
    )
    return judged_valid.unionByName(invalid)


def saved_model_tables(status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The saved model's ``(label, n_docs)`` and ``(label, token, n)`` tables
    from judged lines (``saved_model_line_status``): the ``ok`` ones only. Lines
    that write one count differently, such as 3 and 03, give one row."""
    ok = status.where(F.col("status") == "ok")
    class_counts = ok.where(F.col("kind") == "class").select("label", F.col("n").alias("n_docs")).distinct()
    token_counts = ok.where(F.col("kind") == "token").select("label", "token", "n").distinct()
    return class_counts, token_counts


def run_of(file_path: Column | str) -> Column:
    """The run name: the path segment after ``/runs/``."""
    return F.regexp_extract(file_path, r"/runs/([^/]+)/", 1)


def prediction_line_status(lines: DataFrame) -> DataFrame:
    """Judge every saved prediction line.

    Returns ``line_id, run, file_path, line, status, label, doc_name,
    predicted, log_score``; the parsed fields are set where the status is ok."""
    fields = F.split("line", "\t", -1)
    first_three_empty = F.exists(F.slice(fields, 1, 3), lambda x: x == F.lit(""))
    score = F.element_at(fields, -1)
    status = (
        F.when(is_hidden_name(doc_name_of("file_path")), "skipped")
        .when(F.col("line") == "", "blank")
        .when((F.size(fields) != 4) | first_three_empty, "bad_fields")
        .when(~score.rlike(_DECIMAL), "bad_score")
    )
    judged = lines.select(
        "line_id", run_of("file_path").alias("run"), "file_path", "line", status.alias("status"), fields.alias("f")
    )
    valid = judged.where(F.col("status").isNull())
    first = _first_valid_line(valid, ["run"])
    checked = valid.join(first, ["run", "line"], "left").select(
        "line_id",
        "run",
        "file_path",
        "line",
        F.when(F.col("line_id") != F.col("first_id"), "duplicate").otherwise("ok").alias("status"),
        "f",
    )
    out = checked.unionByName(judged.where(F.col("status").isNotNull()))
    ok = F.col("status") == "ok"
    return out.select(
        "line_id",
        "run",
        "file_path",
        "line",
        "status",
        F.when(ok, F.col("f")[0]).alias("label"),
        F.when(ok, F.col("f")[1]).alias("doc_name"),
        F.when(ok, F.col("f")[2]).alias("predicted"),
        F.when(ok, F.col("f")[3].cast("double")).alias("log_score"),
    )


def load_predictions(lines: DataFrame) -> DataFrame:
    """Typed rows of the ``ok`` prediction lines of every run."""
    return prediction_line_status(lines).where(F.col("status") == "ok").select(
        "line_id", "run", "label", "doc_name", "predicted", "log_score"
    )
