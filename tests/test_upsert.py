"""The upsert table: merging, repeated batches, stops and compaction."""

import os

import pytest

from nbflow.streaming.upsert import UpsertTable

BATCHES = [
    [("a", 3, "old", 1), ("a", 3, "old", 1), ("b", 5, "only", 1)],
    [("a", 1, "new", 1), (None, 4, "no key", 1)],
    [("a", 2, "late", 1), ("c", None, None, 2)],
]
CURRENT = {("a", 1, "new", 4), ("b", 5, "only", 1), (None, 4, "no key", 1), ("c", None, None, 2)}


def batch(spark, rows):
    df = spark.createDataFrame(rows, "id string, place long, text string, n long")
    return df.selectExpr("id", "struct(place, text) AS version", "n")


def rows_of(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture()
def table(scratch):
    return UpsertTable(os.path.join(scratch, "table"), ("id",), ("n",))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_order_of_batches_does_not_matter(spark, table, order):
    for number, i in enumerate(order):
        table.write_batch(batch(spark, BATCHES[i]), number)
    assert rows_of(table.read(spark)) == CURRENT


def test_a_merged_batch_is_stored_as_it_is(spark, table):
    table.write_batch(batch(spark, BATCHES[0]), 0)
    table.write_merged(batch(spark, BATCHES[1]), 1)
    table.write_merged(batch(spark, BATCHES[2]).repartition(2, "id"), 2)
    assert rows_of(table.read(spark)) == CURRENT


def test_repeated_and_unfinished_batches_count_once(spark, table):
    for number, rows in enumerate(BATCHES):
        table.write_batch(batch(spark, rows), number)
    again = UpsertTable(table.path, table.keys, table.counts)  # as after a restart
    again.write_batch(batch(spark, BATCHES[2]), 2)
    os.makedirs(os.path.join(table.path, "batch-000000000003-stopped"))  # no _SUCCESS marker
    assert rows_of(again.read(spark)) == CURRENT
    again.compact(spark)
    again.write_batch(batch(spark, BATCHES[2]), 2)  # already in the snapshot
    assert rows_of(again.read(spark)) == CURRENT


def test_compaction_keeps_what_readers_see(spark, table):
    table.write_batch(batch(spark, BATCHES[0]), 0)
    table.write_batch(batch(spark, BATCHES[1]), 1)
    table.compact(spark)
    table.write_batch(batch(spark, BATCHES[2]), 2)
    table.compact(spark)
    table.compact(spark)
    folders = os.listdir(table.path)
    assert len(folders) == 1 and folders[0].startswith("snapshot-")
    assert table.read(spark).count() == len(CURRENT)
    assert rows_of(table.read(spark)) == CURRENT


def test_compaction_leaves_folders_of_other_runs(spark, table):
    table.write_batch(batch(spark, BATCHES[0]), 0)
    table.write_batch(batch(spark, BATCHES[1]), 1)
    later = UpsertTable(table.path, table.keys, table.counts)
    later.write_batch(batch(spark, BATCHES[2]), 2)
    later.compact(spark)
    assert sorted(f.split("-")[0] for f in os.listdir(table.path)) == ["batch", "batch", "snapshot"]
    assert rows_of(later.read(spark)) == CURRENT
