"""Reading saved count files from folders; all lines are made up."""

import os

from nbflow.plans.saved_jobs import load_model_lines, run_from_folders
from nbflow.sources.stage_lines import read_stage_lines


def write(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "wb") as file:
        file.write(content)


def test_lines_are_kept_exactly(spark, scratch):
    write(f"{scratch}/a b+%", "part-r-00000", b'"q\t\\n\t1\r\nx\x00y\t\'\t2\r\r\n \xc3\xa9 \n\nlast')
    write(f"{scratch}/a b+%", "part-r-00001", b"")
    write(f"{scratch}/a b+%", "_SUCCESS", b"no data")
    write(f"{scratch}/a b+%", ".part-r-00000.crc", b"not a checksum of that file")
    rows = read_stage_lines(spark, scratch).collect()
    want = ['"q\t\\n\t1', "x\x00y\t'\t2", "", " é ", "", "last"]
    assert [r.line for r in sorted(rows, key=lambda r: r.line_id)] == want
    assert {r.file_path.partition(scratch)[2] for r in rows} == {"/a b+%/part-r-00000"}


def test_large_files_are_read_by_several_tasks(spark, scratch):
    write(scratch, "part-r-00000", b"".join(b"label\ttoken%d\t1\n" % i for i in range(200_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 20))
    try:
        lines = read_stage_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 1
        assert lines.select("line").distinct().count() == lines.select("line_id").distinct().count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_one_count_written_in_two_ways_is_one_row(spark):
    lines = "line_id long, file_path string, line string"
    classes = [(1, "/m/p", "a\t2"), (2, "/m/p", "a\t02"), (3, "/m/p", "b\t1"), (4, "/m/p", "b\t2")]
    tokens = [(1, "/m/p", "a\tx\t3"), (2, "/m/p", "a\tx\t03"), (3, "/m/p", "a\ty\t1")]
    model = load_model_lines(spark.createDataFrame(classes, lines), spark.createDataFrame(tokens, lines))
    assert sorted(map(tuple, model.class_counts.collect())) == [("a", 2)]
    assert sorted(map(tuple, model.token_counts.collect())) == [("a", "x", 3), ("a", "y", 1)]


def test_predictions_are_read_back_from_their_folder(spark, scratch):
    write(f"{scratch}/classes", "part-r-00000", b"a\t1\nb\t3\r\nbroken\n")
    write(f"{scratch}/tokens", "part-r-00000", b'a\t"x\\\t5\nb\ty\x00\t2\nb\tz\t1\r\n')
    write(f"{scratch}/out", "part-r-00000", b"an earlier prediction\n")
    docs = [("1", "a", "same name", '"x\\ "x\\'), ("2", "a", "same name", '"x\\ "x\\'), ("3", "b", "n", None), ("4", "c", "m", "y\x00")]
    saved = run_from_folders(
        spark,
        f"{scratch}/classes",
        f"{scratch}/tokens",
        spark.createDataFrame(docs, "doc_id string, label string, doc_name string, text string"),
        f"{scratch}/out",
        report_dir=f"{scratch}/report",
        quarantine_dir=f"{scratch}/bad",
    )
    rows = sorted(map(tuple, saved.collect()))
    assert [r[:3] for r in rows] == [("a", "same name", "a")] * 2 + [("b", "n", "b"), ("c", "m", "b")]
    assert rows[0][3] == rows[1][3] and abs(rows[2][3] - -0.2876820724517809) < 1e-12
    assert [r.line for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["broken"]
    report = spark.read.parquet(f"{scratch}/report")
    assert report.where("scope = 'micro'").first().recall == 0.75
