"""A folder of model versions, one of which is served.

    versions/<name>-<random>/class_counts, token_counts    Parquet
    served/000000001, 000000002, ...                       a line each

A version is written to a folder of its own. Then one small file names it, the
next in a numbered row, and from that moment readers load it: the served model
is what the highest complete entry names. So readers always find one whole
model, a publication that stops half-way changes nothing for them, and earlier
versions stay for a rollback. An entry also keeps the number of the entry that
it replaced.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from nbflow.operators.model import NaiveBayesModel


@dataclass(frozen=True)
class Served:
    """An entry: the version ``name`` in ``folder``, and the entry it replaced."""

    number: int
    name: str
    folder: str
    replaced: int | None


def _place(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _entry(spark: SparkSession, store: str, number: int) -> Served | None:
    """Entry ``number``, or None if it is not there or was never finished."""
    files, place = _place(spark, f"{store}/served/{number:09d}")
    if not files.exists(place):
        return None
    stream = files.open(place)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Served(number, **json.loads(text)) if text.endswith("\n") else None


def _last_number(spark: SparkSession, store: str) -> int:
    files, place = _place(spark, f"{store}/served")
    found = files.listStatus(place) if files.exists(place) else []
    return max((int(f.getPath().getName()) for f in found if f.getPath().getName().isdigit()), default=0)


def served_version(spark: SparkSession, store: str) -> Served | None:
    """The entry that readers follow, or None before the first publication."""
    numbers = range(_last_number(spark, store), 0, -1)
    return next((e for e in (_entry(spark, store, n) for n in numbers) if e), None)


def _serve(spark: SparkSession, store: str, name: str, folder: str, replaced: int | None) -> Served:
    """Add the next entry. Two writers cannot take one number: the file is
    created only if it is not there yet, else this fails."""
    number = _last_number(spark, store) + 1
    files, place = _place(spark, f"{store}/served/{number:09d}")
    stream = files.create(place, False)
    try:
        stream.write((json.dumps({"name": name, "folder": folder, "replaced": replaced}) + "\n").encode())
    finally:
        stream.close()
    return Served(number, name, folder, replaced)


def new_version_folder(name: str) -> str:
    """An unused folder for a version, as a path within the store."""
    return f"versions/{name}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, store: str, name: str, model: NaiveBayesModel) -> Served:
    """Write ``model`` as a new version, then let readers switch to it."""
    folder = new_version_folder(name)
    model.save(f"{store}/{folder}")
    current = served_version(spark, store)
    return _serve(spark, store, name, folder, current.number if current else None)


def roll_back(spark: SparkSession, store: str) -> Served:
    """Serve the version again that the served one replaced. A further rollback
    goes on to the one before that."""
    current = served_version(spark, store)
    before = _entry(spark, store, current.replaced) if current and current.replaced else None
    if before is None:
        raise ValueError(f"no earlier version in {store}")
    return _serve(spark, store, before.name, before.folder, before.replaced)


def load_served(spark: SparkSession, store: str) -> tuple[str, NaiveBayesModel]:
    """Name and model of the served version."""
    current = served_version(spark, store)
    if current is None:
        raise ValueError(f"no published version in {store}")
    return current.name, NaiveBayesModel.load(spark, f"{store}/{current.folder}")
