"""Tab-separated stage folders in the original line formats.

* document counts   ``label⇥n_docs``
* token counts      ``label⇥token⇥n``
* prepared docs     ``label⇥doc_name⇥tok tok ... `` (each token followed by a space)
* predictions       ``label⇥doc_name⇥predicted⇥log_score``

Fields are written verbatim, with no quoting or escaping, so a tab or line
break inside a field would corrupt the format; writing such a row fails the
job before any file is committed. Readers skip files whose name starts with
'_' or '.', and a folder is complete once Spark has written its ``_SUCCESS``
marker.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BREAKS = r"[\t\n\r]"


def _checked(field: Column, name: str) -> Column:
    return F.when(
        field.rlike(_BREAKS),
        F.raise_error(F.concat(F.lit(f"tab or line break in field {name}: "), field)),
    ).otherwise(field)


def tsv_line(fields: list[tuple[str, Column]], free_text: tuple[str, ...] = ()) -> Column:
    """Join fields with tabs. Fields not in ``free_text`` must not contain a
    tab, LF or CR; the row raises an error otherwise."""
    parts = [f if name in free_text else _checked(f.cast("string"), name) for name, f in fields]
    return F.concat_ws("\t", *[p.cast("string") for p in parts])


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (its _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def document_count_lines(class_counts: DataFrame) -> DataFrame:
    return class_counts.select(
        tsv_line([("label", F.col("label")), ("n_docs", F.col("n_docs"))]).alias("line"), F.col("label").alias("_k")
    )


def token_count_lines(token_counts: DataFrame) -> DataFrame:
    return token_counts.select(
        tsv_line([("label", F.col("label")), ("token", F.col("token")), ("n", F.col("n"))]).alias("line"),
        F.concat_ws("\t", "label", "token").alias("_k"),
    )


def prepared_document_lines(prepared: DataFrame) -> DataFrame:
    """``label⇥doc_name⇥`` followed by each token and a space."""
    body = F.when(F.col("text") == "", F.lit("")).otherwise(F.concat(F.col("text"), F.lit(" ")))
    return prepared.select(
        tsv_line([("label", F.col("label")), ("doc_name", F.col("doc_name")), ("tokens", body)], ("tokens",)).alias(
            "line"
        ),
        F.concat_ws("\t", "label", "doc_name").alias("_k"),
    )


def prediction_lines(predictions: DataFrame) -> DataFrame:
    """``label⇥doc_name⇥predicted⇥score``; the score in Java's shortest
    round-trip notation (Spark's double-to-string cast)."""
    return predictions.select(
        tsv_line(
            [
                ("label", F.col("label")),
                ("doc_name", F.col("doc_name")),
                ("predicted", F.col("predicted")),
                ("log_score", F.col("log_score").cast("string")),
            ]
        ).alias("line"),
        F.concat_ws("\t", "label", "doc_name").alias("_k"),
    )


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Put what ``write(folder)`` writes at ``path``.

    The new folder is written beside the target and takes its place only once
    it is complete, so a failed write leaves an earlier folder as it was. That
    one is kept beside the new one, as ``_replaced-...``, for the owner to delete."""
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    run = uuid.uuid4().hex[:12]
    fresh, old = f"{parent}/_writing-{run}-{name}", f"{parent}/_replaced-{run}-{name}"
    write(fresh)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = jpath(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moves = [(path, old)] if store.exists(jpath(path)) else []
    for a, b in [*moves, (fresh, path)]:
        if not store.rename(jpath(a), jpath(b)):
            raise OSError(f"cannot move {a} to {b}")


def save_stage(lines: DataFrame, path: str, sorted_output: bool = False) -> None:
    """Write stage lines (with their ``_k`` sort key) to ``path``, replacing it."""
    ordered = lines.orderBy("_k") if sorted_output else lines
    replace_folder(lines.sparkSession, path, ordered.select("line").write.text)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the data files of a stage folder (hidden files skipped)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _read_fields(spark: SparkSession, path: str, schema: list[tuple[str, str]], pattern: str) -> DataFrame:
    """Fields of tab-separated lines as ``save_stage`` writes them. A line with
    another number of fields, or a last one unlike ``pattern``, fails the read."""
    fields = F.split("value", "\t", -1)
    good = (F.size(fields) == len(schema)) & F.try_element_at(fields, F.lit(-1)).rlike(pattern)
    checked = F.when(good, fields).otherwise(F.raise_error(F.concat(F.lit("malformed line: "), "value")))
    lines = spark.read.text(path, lineSep="\n").select(checked.alias("f"))
    return lines.select(*[F.col("f")[i].cast(kind).alias(name) for i, (name, kind) in enumerate(schema)])


_COUNT = r"^[0-9]+\z"
_SCORE = r"^(?:-?[0-9.]+(?:E-?[0-9]+)?|NaN|-?Infinity)\z"


def read_document_counts(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of a document-count folder; a malformed line fails the read."""
    return _read_fields(spark, path, [("label", "string"), ("n_docs", "long")], _COUNT)


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of a token-count folder; a malformed line fails the read."""
    return _read_fields(spark, path, [("label", "string"), ("token", "string"), ("n", "long")], _COUNT)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of a prediction folder, one for each line, equal ones
    included; a malformed line fails the read."""
    texts = [(name, "string") for name in ("label", "doc_name", "predicted")]
    return _read_fields(spark, path, [*texts, ("log_score", "double")], _SCORE)
