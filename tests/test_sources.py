"""Directory trees, listings, saved lines and the stage formats."""

import os

import pytest
from pyspark.sql import functions as F

from nbflow.operators import model as nb
from nbflow.sources import stage_files as sf
from nbflow.sources.corpus import corpus_documents, corpus_lines, listing_from_directory, without_copies
from nbflow.sources.stage_lines import prediction_line_status, saved_model_line_status
from nbflow.operators import scoring as sc
from nbflow.plans.prediction_jobs import classify_directories
from nbflow.sources.tables import read_table
from nbflow.sources.stage_files import read_token_counts


def write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture()
def tree(scratch):
    root = os.path.join(scratch, "tree")
    write(root, "a/1.txt", b"x\ny\n")
    write(root, "a/empty.txt", b"")
    write(root, "a/_h.txt", b"h\n")
    write(root, "a/.h", b"h\n")
    write(root, "b/1.txt", b"x\r\ny\rz")
    write(root, "g/b/1.txt", b"\xef\xbb\xbfq\n\nr s\n")
    write(root, "c d/e+f g%.txt", b"w\n")
    return root


def test_directory_tree_documents(spark, tree):
    docs = corpus_documents(listing_from_directory(spark, tree))
    counts = {r.label: r.n_docs for r in nb.class_doc_counts(docs).collect()}
    assert counts == {"a": 2, "b": 2, "c d": 1}
    names = {r.doc_name for r in docs.collect()}
    assert "e+f g%.txt" in names and "_h.txt" not in names and ".h" not in names
    toks = {(r.doc_id[len(tree):], r.token) for r in nb.token_occurrences(docs).collect()}
    assert ("/b/1.txt", "z") in toks and ("/g/b/1.txt", "q") in toks and ("/g/b/1.txt", "s") in toks
    assert not any(t == "" for _, t in toks)


def test_folders_are_classified_like_their_listing(spark, tree, scratch):
    target = os.path.join(scratch, "predictions")
    got = classify_directories(spark, tree, tree, target)
    docs = corpus_documents(listing_from_directory(spark, tree))
    want = sc.classify(nb.train(docs), docs)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert spark.read.parquet(target).where("doc_id LIKE '%/a/empty.txt'").first().predicted is not None


def test_lines_of_documents(spark):
    # Made-up bodies with every kind of line end.
    rows = [("p1", "a", "x\r\ny\rz"), ("p2", "a", ""), ("p3", "a", "q\n\nr s\n"), ("p4", "a", "end\n")]
    lines = corpus_lines(spark.createDataFrame(rows, "doc_id string, label string, text string"))
    got = sorted((r.doc_id, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("p1", 1, "x"), ("p1", 2, "y"), ("p1", 3, "z"),
        ("p3", 1, "q"), ("p3", 2, ""), ("p3", 3, "r s"),
        ("p4", 1, "end"),
    ]


def test_listing_copies_and_bad_bytes(spark):
    schema = "file_id long, path string, body binary, n_bytes long, modified_at timestamp, listed_at timestamp"
    # Made-up listing rows: a repeated crawl row, a NULL body and invalid UTF-8.
    rows = [
        (1, "/r/s/t/c/a.txt", bytearray(b"tok tok"), 7, None, None),
        (1, "/r/s/t/c/a.txt", bytearray(b"tok tok"), 7, None, None),
        (2, "/r/s/t/c/b.txt", None, 0, None, None),
        (3, "/r/s/t/c/c.txt", bytearray(b"a\xffb \xef\xbb\xbf"), 5, None, None),
        (4, "/r/s/t/c/\xe9.txt", bytearray(b"\xef\xbb\xbfhi"), 5, None, None),
    ]
    docs = corpus_documents(spark.createDataFrame(rows, schema))
    texts = {r.doc_name: r.text for r in docs.collect()}
    assert texts == {"a.txt": "tok tok", "c.txt": "a�b ﻿", "\xe9.txt": "hi"}
    counts = {(r.label, r.token): r.n for r in nb.class_token_counts(docs).collect()}
    assert counts == {("c", "tok"): 2, ("c", "a�b"): 1, ("c", "﻿"): 1, ("c", "hi"): 1}


def test_token_counts_tsv_round_trip_keeps_quotes(spark, scratch):
    counts = spark.createDataFrame(
        [("c", '"q', 1), ("c", 'x"y', 2), ("c", "b\\c", 3)], "label string, token string, n long"
    )
    path = os.path.join(scratch, "output2")
    sf.save_stage(sf.token_count_lines(counts), path)
    back = {(r.label, r.token, r.n) for r in read_token_counts(spark, path).collect()}
    assert back == {("c", '"q', 1), ("c", 'x"y', 2), ("c", "b\\c", 3)}


def test_tab_in_label_fails_export_and_writes_nothing(spark, scratch):
    counts = spark.createDataFrame([("bad\tlabel", "t", 1)], "label string, token string, n long")
    path = os.path.join(scratch, "out")
    with pytest.raises(Exception):
        sf.save_stage(sf.token_count_lines(counts), path)
    assert not os.path.exists(path) or not [f for f in os.listdir(path) if f.startswith("part-")]


def test_malformed_token_count_file_fails_the_read(spark, scratch):
    path = os.path.join(scratch, "output2")
    write(path, "part-00000", b"a\ttwo words\toops\n")
    with pytest.raises(Exception):
        read_token_counts(spark, path).collect()


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_path string, line_no long, line string")


def test_saved_model_line_status(spark):
    cls = lines_df(spark, [
        (1, "/m/output1/part-r-00000", 1, "a\t3"),
        (2, "/m/output1/part-r-00000", 2, ""),
        (3, "/m/output1/part-r-00000", 3, "b\t12x"),
        (4, "/m/output1/part-r-00001", 1, "a\t3"),
        (5, "/m/output1/.part.crc", 1, "junk"),
        (6, "/m/output1/part-r-00001", 2, "c\t1"),
        (7, "/m/output1/part-r-00001", 3, "c\t2"),
        (8, "/m/output1/part-r-00001", 4, "d\t-1"),
        (9, "/m/output1/part-r-00001", 5, "e\t4\r"),
    ])
    tok = lines_df(spark, [
        (11, "/m/output2/part-r-00000", 1, "a\tx\t0"),
        (12, "/m/output2/part-r-00000", 2, "a\tx y\t2"),
        (13, "/m/output2/part-r-00000", 3, "a two\t3"),
        (14, "/m/output2/part-r-00000", 4, "a\t\t3"),
        (15, "/m/output2/part-r-00000", 5, "a\tz\t99999999999999999999"),
    ])
    got = {r.line_id: r.status for r in saved_model_line_status(cls, tok).collect()}
    assert got == {
        1: "ok", 2: "blank", 3: "bad_count", 4: "duplicate", 5: "skipped", 6: "conflict", 7: "conflict",
        8: "bad_count", 9: "bad_count", 11: "bad_count", 12: "ok", 13: "bad_fields", 14: "bad_fields", 15: "bad_count",
    }


def test_prediction_line_status(spark):
    rows = lines_df(spark, [
        (1, "/runs/r1/output4/part-r-00000", 1, "a\td 1.txt\ta\t-1.5"),
        (2, "/runs/r1/output4/part-r-00000", 2, "a\td 1.txt\ta\t-1.5"),
        (3, "/runs/r2/output4/part-r-00000", 1, "a\td 1.txt\ta\t-1.5"),
        (4, "/runs/r1/output4/part-r-00000", 3, "a\td2\tb\tNaN"),
        (5, "/runs/r1/output4/part-r-00000", 4, "a\td3\tb\t-Infinity"),
        (6, "/runs/r1/output4/part-r-00000", 5, "a\td4\tb\tabc"),
        (7, "/runs/r1/output4/part-r-00000", 6, "a d5\tb\t-2"),
        (8, "/runs/r1/output4/_SUCCESS", 1, ""),
        (9, "/runs/r1/output4/part-r-00000", 7, ""),
        (10, "/runs/r1/output4/part-r-00000", 8, "a\td6\tb\t-1.0E-5"),
    ])
    got = {r.line_id: (r.run, r.status) for r in prediction_line_status(rows).collect()}
    assert got == {
        1: ("r1", "ok"), 2: ("r1", "duplicate"), 3: ("r2", "ok"), 4: ("r1", "ok"), 5: ("r1", "ok"),
        6: ("r1", "bad_score"), 7: ("r1", "bad_fields"), 8: ("r1", "skipped"), 9: ("r1", "blank"), 10: ("r1", "ok"),
    }
    scores = {r.line_id: r.log_score for r in prediction_line_status(rows).where(F.col("status") == "ok").collect()}
    assert scores[5] == float("-inf") and scores[4] != scores[4]


def test_folders_are_listed_by_tasks(spark, scratch):
    # Made-up files with odd names, in nested, empty and hidden folders.
    names = ["a b+%20é.txt", "x/1", "x/y/z/2", "x/y/empty", "_no/3", "x/.no", "x=1/4"]
    for i, name in enumerate(names):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(b"" if name.endswith("empty") else b"\xff" * (i + 1))
    os.makedirs(f"{scratch}/nothing")
    for root in (scratch, f"file://{scratch}/"):
        rows = listing_from_directory(spark, root).collect()
        found = {r.path.removeprefix(f"{scratch}/"): (bytes(r.body), r.n_bytes) for r in rows}
        kept = {n: i + 1 for i, n in enumerate(names) if "no" not in n}
        assert found == {n: (b"", 0) if n.endswith("empty") else (b"\xff" * k, k) for n, k in kept.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_copies_go_without_moving_bodies(spark, data_dir, folder):
    listing = read_table(spark, os.path.join(data_dir, folder), "train_files")
    want = sorted(map(repr, corpus_documents(listing, keep=("listed_at",)).collect()))
    assert listing.count() > len(want)
    in_place = corpus_documents(without_copies(listing, spread=0), keep=("listed_at",), copies=False)
    assert sorted(map(repr, in_place.collect())) == want
    assert "Exchange hashpartitioning" not in in_place._jdf.queryExecution().executedPlan().toString()
    shuffled = corpus_documents(without_copies(listing, spread=0, most=0), keep=("listed_at",), copies=False)
    assert sorted(map(repr, shuffled.collect())) == want
