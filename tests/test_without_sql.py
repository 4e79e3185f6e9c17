"""Jobs whose result SQL cannot state exactly: sketches (checked against
exact answers within their error bounds), streams (against batch results
and across restarts) and jobs that write folders (round trips)."""

import math
import os

import pytest
from pyspark.sql import functions as F

from nbflow.functions.text import token_array
from nbflow.operators import model as nb
from nbflow.operators import scoring as sc
from nbflow.operators.sketches import heavy_hitters
from nbflow.plans import corpus_jobs, model_jobs, prediction_jobs, saved_jobs, stage_jobs
from nbflow.plans.common import training_documents
from nbflow.sources import stage_files
from nbflow.sources.stage_lines import load_predictions
from nbflow.sources.tables import read_table
from nbflow.streaming import feed_jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def exact_vocab(spark, folder):
    counts = nb.class_token_counts(training_documents(spark, folder))
    return {r.label: r.vocab_size for r in nb.class_denominators(counts).collect()}


def test_approx_vocabulary_within_bounds(spark, sf):
    exact = exact_vocab(spark, sf)
    approx = {r.label: r.approx_vocab for r in model_jobs.approx_vocabulary_size(spark, sf).collect()}
    assert set(approx) == set(exact)
    for label, v in exact.items():
        bound = 0.05 if v < 1000 else 0.02
        assert abs(approx[label] - v) <= bound * v, (label, v, approx[label])


def test_heavy_hitters_bounds(spark, sf):
    docs = training_documents(spark, sf)
    exact = {(r.label, r.token): r.n for r in nb.class_token_counts(docs).collect()}
    totals = {}
    for (label, _), n in exact.items():
        totals[label] = totals.get(label, 0) + n
    # Few tracked tokens over many tasks make the sketch drop tokens.
    tracked = 1000
    occ = nb.token_occurrences(docs, ("label",)).repartition(16)
    got = {(r.label, r.token): r.approx_n for r in heavy_hitters(occ, support=0.01, tracked=tracked).collect()}
    for key, a in got.items():
        assert abs(a - exact[key]) <= 4 * totals[key[0]] / tracked
    full = {(r.label, r.token): r.approx_n for r in model_jobs.approx_top_tokens_per_class(spark, sf).collect()}
    for key, a in full.items():
        assert abs(a - exact[key]) <= 0.001 * totals[key[0]]
        assert exact[key] / totals[key[0]] >= 0.005
    assert all(k in full for k, n in exact.items() if n / totals[k[0]] >= 0.01)


def rank_ok(values, v, q, n):
    """v is acceptable if its rank lies within 1% of n (at least 1) of q*n."""
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    target = q * n
    slack = max(1, 0.01 * n)
    return below - slack <= target <= at_or_below + slack


def test_document_length_quantiles(spark, sf):
    docs = training_documents(spark, sf).select("label", F.size(token_array("text")).alias("n")).collect()
    by_label = {}
    for r in docs:
        by_label.setdefault(r.label, []).append(r.n)
    for r in corpus_jobs.document_length_quantiles(spark, sf).collect():
        vals = by_label[r.label]
        assert r.n_docs == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, v, q, len(vals)), (r.label, q, v)


def test_score_quantiles_per_run(spark, sf):
    preds = load_predictions(read_table(spark, sf, "prediction_lines")).collect()
    groups = {}
    for r in preds:
        if r.log_score is not None and math.isfinite(r.log_score):
            groups.setdefault((r.run, r.predicted), []).append(r.log_score)
    out = saved_jobs.score_quantiles_per_run(spark, sf).collect()
    assert {(r.run, r.predicted) for r in out} == set(groups)
    for r in out:
        vals = groups[(r.run, r.predicted)]
        assert r.n == len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert rank_ok(vals, v, q, len(vals))


def test_distinct_docs_per_day_stream(spark, sf):
    feed = read_table(spark, sf, "incoming_docs")
    exact = {
        r.day: (r.n_rows, r.n_docs)
        for r in feed.groupBy(F.to_date("received_at").alias("day"))
        .agg(F.count("*").alias("n_rows"), F.count_distinct("doc_id").alias("n_docs"))
        .collect()
    }
    got = {r.day: (r.n_rows, r.approx_docs) for r in feed_jobs.approx_distinct_docs_per_day(spark, sf).collect()}
    assert set(got) == set(exact)
    for day, (n_rows, n_docs) in exact.items():
        assert got[day][0] == n_rows
        assert abs(got[day][1] - n_docs) <= (0 if n_docs < 1000 else 0.02 * n_docs)


def test_hourly_volume_stream_equals_batch(spark, sf):
    model = nb.train(training_documents(spark, sf))
    feed = read_table(spark, sf, "incoming_docs")
    on_time = feed.where((F.unix_micros("received_at") - F.unix_micros("sent_at")) <= 2 * 3_600_000_000)
    with_row = on_time.withColumn("row_id", F.monotonically_increasing_id())
    pred = sc.classify(model, with_row.select("row_id", "doc_id", "sent_at", "text"), ("row_id", "doc_id", "sent_at"))
    expected = {
        (r.w, r.predicted): r.n
        for r in pred.groupBy(F.date_trunc("hour", "sent_at").alias("w"), "predicted")
        .agg(F.count_distinct("doc_id").alias("n"))
        .collect()
    }
    got = {(r.window_start, r.predicted): r.n_docs for r in feed_jobs.hourly_class_volume_stream(spark, sf).collect()}
    assert got == expected


def test_classify_stream_restarts_without_loss(spark, sf, scratch):
    """Feed the stream in two deliveries with a stop in between."""
    feed = read_table(spark, sf, "incoming_docs")
    first, second = feed.randomSplit([0.5, 0.5], seed=7)
    inbox = os.path.join(scratch, "inbox")
    first.write.parquet(os.path.join(inbox, "part1"))
    model = nb.train(training_documents(spark, sf))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    src = os.path.join(inbox, "*")
    feed_jobs.classify_incoming_stream_job(spark, model, src, table, ckpt)
    second.write.parquet(os.path.join(inbox, "part2"))
    _, t = feed_jobs.classify_incoming_stream_job(spark, model, src, table, ckpt)
    streamed = {r.doc_id: (r.predicted, round(r.log_score, 6)) for r in t.read(spark).collect()}
    batch = {r.doc_id: (r.predicted, round(r.log_score, 6)) for r in feed_jobs.classify_incoming_stream(spark, sf).collect()}
    assert streamed == batch


def test_resume_after_a_stop_equals_an_uninterrupted_run(spark, sf, scratch):
    run_dir = os.path.join(scratch, "run")
    stage_jobs.count_class_documents(spark, sf, os.path.join(run_dir, "output1"))
    partial = os.path.join(run_dir, "output2")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000-x.txt"), "w") as fh:
        fh.write("made-up\tpartial\t1\n")  # a half-written stage: no _SUCCESS marker
    resumed = stage_jobs.resume_run(spark, sf, run_dir)
    fresh = stage_jobs.train_predict_evaluate(spark, sf, os.path.join(scratch, "fresh"))

    def key(r):
        return (r.scope, r.label or "")

    a = sorted(((key(r), r.precision, r.recall, r.f1) for r in resumed.collect()), key=repr)
    b = sorted(((key(r), r.precision, r.recall, r.f1) for r in fresh.collect()), key=repr)
    assert repr(a) == repr(b)
    tokens = stage_files.read_token_counts(spark, partial)
    assert tokens.where(F.col("label") == "made-up").count() == 0
    assert tokens.count() == nb.class_token_counts(training_documents(spark, sf)).count()


def test_legacy_stage_files_round_trip(spark, sf, scratch):
    lines = stage_jobs.legacy_stage_files(spark, sf, os.path.join(scratch, "legacy"))
    tok = lines.where(F.col("stage") == "output2").select(F.split("line", "\t").alias("f"))
    got = {(r.f[0], r.f[1], int(r.f[2])) for r in tok.collect()}
    want = {(r.label, r.token, r.n) for r in nb.class_token_counts(training_documents(spark, sf)).collect()}
    assert got == want
    pred = lines.where(F.col("stage") == "output4").select(F.split("line", "\t").alias("f")).collect()
    ref = {(r.label, r.doc_id.rsplit("/", 1)[1]): r.predicted for r in prediction_jobs.classify_test_documents(spark, sf).collect()}
    assert {(r.f[0], r.f[1]): r.f[2] for r in pred} == ref
    prepared = lines.where(F.col("stage") == "output3").first().line
    assert prepared.endswith(" ") or prepared.endswith("\t")


def test_explanations_match_brute_force(spark):
    doc = "doc_id string, label string, text string"
    train = spark.createDataFrame(
        [("d1", "a", "x x y z"), ("d2", "a", "x w"), ("d3", "b", "y y z q"), ("d4", "c", "q")], doc
    )
    test = spark.createDataFrame([("t1", "a", "x y y q q v"), ("t2", "b", "")], doc)
    model = nb.train(train)
    found = sc.best_two(model, nb.token_frequencies(test, ("doc_id",)), ("doc_id",))
    margin = {r.doc_id: r for r in found.collect()}
    counts = {(r.label, r.token): r.n for r in model.token_counts.collect()}
    den = {r.label: r.denominator for r in nb.class_denominators(model.token_counts).collect()}

    def lp(c, w):
        return math.log((counts.get((c, w), 0) + 1) / den[c])

    m = margin["t1"]
    tf = {"x": 1, "y": 2, "q": 2, "v": 1}
    want = sorted(((-(n * (lp(m.predicted, w) - lp(m.runner_up, w))), w) for w, n in tf.items()))[:5]
    got = sorted(sc.explain(model, test).collect(), key=lambda r: (r.doc_id, r.rank))
    assert [(r.token, round(r.contribution, 9)) for r in got if r.doc_id == "t1"] == [
        (w, round(-c, 9)) for c, w in want
    ]


def test_retrain_and_promote_compares_micro_f1(spark, sf, scratch):
    target = os.path.join(scratch, "model")
    row = stage_jobs.retrain_and_promote_model(spark, sf, target).first()
    report = stage_jobs.train_predict_evaluate(spark, sf, os.path.join(scratch, "run"))
    micro = report.where(F.col("scope") == "micro").first().f1
    assert row.candidate_micro_f1 == pytest.approx(micro)
    assert row.promoted == (row.candidate_micro_f1 > row.current_micro_f1 or math.isnan(row.current_micro_f1))
    assert os.path.exists(os.path.join(target, "output2", "_SUCCESS")) == row.promoted


@pytest.mark.parametrize(
    "job", ["dedupe_incoming_docs", "classify_incoming_stream", "hourly_class_volume_stream", "approx_distinct_docs_per_day"]
)
def test_streams_read_a_table_of_several_files(spark, data_dir, scratch, job):
    tables = os.path.join(data_dir, "sf0.001")
    for name in ("train_files", "incoming_docs"):
        read_table(spark, tables, name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    run = getattr(feed_jobs, job)
    assert sorted(map(repr, run(spark, scratch).collect())) == sorted(map(repr, run(spark, tables).collect()))


def test_distinct_docs_are_exact_below_a_thousand(spark, scratch):
    rows = spark.range(999).selectExpr(
        "id AS doc_id", "timestamp'2026-01-05 10:00:00' + make_dt_interval(id % 3) AS received_at"
    )
    feed = rows.selectExpr("doc_id", "received_at AS sent_at", "received_at", "'' AS channel", "'' AS text", "'' AS known_label")
    one_day = feed.withColumn("received_at", F.lit("2026-01-05 10:00:00").cast("timestamp"))
    one_day.unionByName(one_day).write.parquet(os.path.join(scratch, "incoming_docs.parquet"))
    row = feed_jobs.approx_distinct_docs_per_day(spark, scratch).first()
    assert (row.n_rows, row.approx_docs) == (1998, 999.0)


def test_failed_export_keeps_the_earlier_one(spark, scratch):
    folder = os.path.join(scratch, "export")
    good = spark.createDataFrame([("a", "x", 1)], "label string, token string, n long")
    stage_files.save_stage(stage_files.token_count_lines(good), folder)
    bad = spark.createDataFrame([("a\tb", "x", 1)], "label string, token string, n long")
    with pytest.raises(Exception, match="tab or line break"):
        stage_files.save_stage(stage_files.token_count_lines(bad), folder)
    assert [tuple(r) for r in stage_files.read_token_counts(spark, folder).collect()] == [("a", "x", 1)]


def test_odd_tokens_survive_a_saved_model(spark, scratch):
    tokens = ["\0nul", '"quoted"', "back\\slash", "#", "é"]
    counts = spark.createDataFrame([("a", t, 2) for t in tokens], "label string, token string, n long")
    classes = spark.createDataFrame([("a", 1)], "label string, n_docs long")
    stage_jobs.save_model(classes, counts, os.path.join(scratch, "model"))
    read = stage_files.read_token_counts(spark, os.path.join(scratch, "model", "output2"))
    assert sorted(r.token for r in read.collect()) == sorted(tokens)
    model = nb.NaiveBayesModel(stage_files.read_document_counts(spark, os.path.join(scratch, "model", "output1")), read)
    doc = spark.createDataFrame([("d", "a", "# é")], "doc_id string, label string, text string")
    assert sc.classify(model, doc).first().predicted == "a"


def test_updated_counts_do_not_depend_on_the_time_zone(spark, sf):
    totals = set()
    for zone in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        totals.add(model_jobs.update_class_counts_incrementally(spark, sf).agg(F.sum("n_docs")).first()[0])
    assert len(totals) == 1


def test_documents_without_a_model_stay(spark):
    doc = "doc_id string, label string, text string, fold int"
    train = spark.createDataFrame([("d1", "a", "x", 0)], doc)
    test = spark.createDataFrame([("t1", "a", "x", 0), ("t2", "a", "x", 1)], doc)
    got = {r.doc_id: r.predicted for r in sc.classify(nb.train(train, key="fold"), test).collect()}
    assert got == {"t1": "a", "t2": None}
