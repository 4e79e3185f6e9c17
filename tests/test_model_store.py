import os

import pytest

from nbflow.operators.model import NaiveBayesModel
from nbflow.sources import model_store as ms


def model(spark, n):
    return NaiveBayesModel(
        spark.createDataFrame([("a", n)], "label string, n_docs long"),
        spark.createDataFrame([("a", "t", n)], "label string, token string, n long"),
    )


def served(spark, store):
    name, found = ms.load_served(spark, store)
    counts = {found.class_counts.first().n_docs, found.token_counts.first().n}
    assert len(counts) == 1  # both tables are of one version
    return name, counts.pop()


def test_versions_are_published_and_rolled_back(spark, scratch):
    with pytest.raises(ValueError, match="no published version"):
        ms.load_served(spark, scratch)
    for n in (1, 2, 3):
        ms.publish(spark, scratch, f"v{n}", model(spark, n))
        assert served(spark, scratch) == (f"v{n}", n)
    ms.roll_back(spark, scratch)
    assert served(spark, scratch) == ("v2", 2)
    ms.publish(spark, scratch, "v4", model(spark, 4))
    ms.roll_back(spark, scratch)
    assert served(spark, scratch) == ("v2", 2)  # what v4 replaced, not the version withdrawn before
    ms.roll_back(spark, scratch)
    assert served(spark, scratch) == ("v1", 1)
    with pytest.raises(ValueError, match="no earlier version"):
        ms.roll_back(spark, scratch)


def test_a_stop_at_any_point_changes_nothing_for_readers(spark, scratch):
    ms.publish(spark, scratch, "v1", model(spark, 1))
    model(spark, 2).class_counts.write.parquet(f"{scratch}/{ms.new_version_folder('v2')}/class_counts")
    assert served(spark, scratch) == ("v1", 1)
    with open(os.path.join(scratch, "served", "000000002"), "w") as file:
        file.write('{"name": "v2", "fol')  # made up: an entry cut off while it was written
    assert served(spark, scratch) == ("v1", 1)
    ms.publish(spark, scratch, "v3", model(spark, 3))
    assert served(spark, scratch) == ("v3", 3)


def test_two_writers_cannot_take_one_number(spark, scratch, monkeypatch):
    ms.publish(spark, scratch, "v1", model(spark, 1))
    monkeypatch.setattr(ms, "_last_number", lambda *_: 0)
    with pytest.raises(Exception, match="exist"):
        ms._serve(spark, scratch, "v2", "versions/v2", None)
