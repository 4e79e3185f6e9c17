"""Operators over documents against brute force, odd rows included."""

import hashlib
import math
import random
import re
import sys
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from rows import DOCUMENT, documents

from nbflow.llm import lm_scoring, mixing, passages, quality, simhash, substrings, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture()
def warehouse(spark, scratch):
    spark.createDataFrame(documents(), DOCUMENT).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def texts():
    return {row[0]: row[1] or "" for row in documents()}


def test_simhash_groups(spark, warehouse):
    def expected(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        if not words:
            return 0
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: expected(t) for i, t in texts().items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {tuple(r) for r in simhash.near_duplicate_report(spark, warehouse).collect()}
    assert got == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(spark.read.parquet(f"{warehouse}/documents.parquet"))
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_repeated_strings(spark, warehouse):
    seen, want = set(), {}
    for i, text in sorted(texts().items()):
        data = text.encode()
        removed = [False] * len(data)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                removed[s : s + 100] = [True] * 100
            seen.add(data[s : s + 100])
        spans = sum(r and not before for r, before in zip(removed, [False, *removed]))
        kept = bytes(b for b, r in zip(data, removed) if not r)
        want[i] = (len(data), sum(removed), spans, hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in suffixes.repeat_report(spark, warehouse).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 0


def test_suffix_queues_on_disk_change_nothing(spark):
    passages = [b"abracadabra" * 3, b"cadabra" * 4, b"aaaaaaaaaaaaaaaaaaaa"]
    args = (passages, suffixes.np.arange(3), suffixes.np.zeros(3, int), 8)
    small, large = suffixes.later_windows(*args, block=5), suffixes.later_windows(*args)
    assert [x.tolist() for x in small] == [x.tolist() for x in large]


def test_shard_search_needs_little_memory():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    parts = [" ".join(rng.choices(words, k=60)).encode() for _ in range(5000)]
    parts += parts[:500]
    numbers = np.arange(len(parts))
    tracemalloc.start()
    found, _ = suffixes.later_windows(parts, numbers, numbers * 0, 100, block=1 << 14)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found.tolist()) == set(range(5000, 5500))
    assert peak < 4 * sum(map(len, parts))


def test_common_line_is_dealt_to_many_shards(spark, monkeypatch):
    monkeypatch.setattr(passages, "LARGE_GROUP", 20)
    rng = random.Random(4)
    noise = lambda: "".join(rng.choices("abcdefghijklmnop", k=150))
    line = noise()[:60]
    texts = [noise() + line + noise() for _ in range(200)]
    texts += [texts[i][90:260] + noise() for i in range(5)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = passages.repeated_runs(frame, passages.byte_symbols, 100, 24).localCheckpoint()
    cut = lambda text, starts, ends: [text[a:b] for a, b in zip(starts, ends)]
    shards = passages.open_passages(frame, runs, cut, passages.byte_symbols, 100)
    sizes = [r["count"] for r in shards.groupBy("anchor").count().collect()]
    assert max(sizes) < 20 < len(sizes)
    spans = {}
    for r in suffixes.repeated_spans(frame).collect():
        spans.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    assert spans == {200 + i: set(range(170)) for i in range(5)}


def test_repeated_passages(spark, warehouse):
    words = {i: WORD.findall(t) for i, t in texts().items()}
    count = Counter(tuple(w[s : s + 35]) for w in words.values() for s in range(len(w) - 34))
    want = {}
    for i, own in words.items():
        removed = [False] * len(own)
        for s in range(len(own) - 34):
            if count[tuple(own[s : s + 35])] > 1:
                removed[s : s + 35] = [True] * 35
        kept = " ".join(w for w, r in zip(own, removed) if not r)
        want[i] = (len(own), sum(removed), hashlib.sha256(kept.encode()).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in substrings.passage_report(spark, warehouse).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 0


def test_quality_counts(spark, warehouse):
    want = {}
    for i, text in texts().items():
        words = WORD.findall(text)
        windows = [tuple(words[s : s + 5]) for s in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {s + k for s, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        base = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = sum(c in "#*$%&|<>" for c in text)
        want[i] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), base)
    rows = quality.quality_report(spark, warehouse).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == want
    assert not any(r.kept for r in rows if r.base_failed)


def test_divergent_text_is_rejected(spark):
    clean = " ".join(["the cat and the dog went to the house of a friend in that town"] * 8).split()
    rows = [(i, " ".join(clean[i % 9 :] + [str(i)]), "en") for i in range(30)] + [(99, "x#$ y|& " * 60, "en")]
    features = quality.text_features(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    distance = {r.doc_id: r.character_distance for r in quality.judge(features).collect()}
    assert distance[99] > quality.MAX_CHARACTER_DISTANCE > max(d for i, d in distance.items() if i != 99)


def test_rows_are_kept_by_their_own_text(spark):
    clean = "a cat and the dog went to some house of my friend in that town"
    rows = [(None, clean, "en"), (None, "short", "en"), (1, clean + " today", None), (1, None, None), (2, clean, "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert Counter(map(tuple, quality.filter_documents(frame).collect())) == Counter([rows[0], rows[2], rows[4]])


def test_mix_meets_targets(spark, scratch):
    rows = [(i, "w " * (1 + i % 7), ("b", "a", None)[min(2, i % 10)]) for i in range(3000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = mixing.mix_report(spark, scratch).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken % r.size == 0 and r.taken <= 3 * r.size
    total = sum(sizes.values())
    # Weights are 1, 2, 3 for a, b and NULL; a and b are small, so capped.
    share = {"a": total / 6, "b": total / 3}
    capped = {s: min(3 * sizes[s], share[s]) for s in share}
    assert target[None] == pytest.approx(total - sum(target[s] for s in share))
    assert all(target[s] >= capped[s] - 1e-6 and target[s] <= 3 * sizes[s] + 1e-6 for s in share)
    assert all(abs(taken[s] - target[s]) <= 7 for s in sizes)
    again = mixing.mix_report(spark, scratch).collect()
    assert sorted(got) == sorted(again)
    mixed = mixing.mix_documents(spark.read.parquet(f"{scratch}/documents.parquet"))
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in got if r.copies})


def test_language_models_tell_held_out_texts_apart(spark):
    rng = random.Random(1)
    kinds = [[f"{c}{i}" for i in range(40)] for c in "ab"]
    texts = [" ".join(rng.choices(kinds[i % 2] + ["and", "or"], k=60)) for i in range(400)]
    rows = [(i, t, i % 2 == 0 if i < 300 else None) for i, t in enumerate(texts)] + [(999, None, None), (998, " ", False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    got = {r.doc_id: r.difference for r in lm_scoring.score_documents(frame, frame, block_bytes=9000).collect()}
    assert len(got) == len(rows)
    assert got.pop(999) is None and got.pop(998) is None
    order = sorted((i for i in got if i >= 300), key=got.get)
    assert sum(i % 2 == 0 for i in order[:50]) >= 48


def test_language_model_scores_equal_plain_counting(spark):
    rows = [(r[0], r[1], (True, False, None)[r[0] % 3]) for r in documents()] + [(None, "al be al", False)]
    words = [WORD.findall(t or "") for _, t, _ in rows]
    counts = []
    for kinds in ((True,), (True, False)):
        own = [w for w, row in zip(words, rows) if row[2] in kinds]
        counts.append(Counter(x for w in own for x in [*w, *zip(w, w[1:])]))
    vocabulary = len({x for w in words for x in w})
    sizes = [sum(n - 1 for x, n in c.items() if isinstance(x, str)) for c in counts]

    def entropy(own, model):
        scale = sizes[0] / sizes[model]
        n = lambda x: max(counts[model][x] - 1, 0) * scale
        total = 0.0
        for before, word in zip([None, *own], own):
            p = (n(word) + 1) / (sizes[0] + vocabulary + 1)
            if before is not None:
                p = (min(n((before, word)), n(before)) + 20 * p) / (n(before) + 20)
            total -= math.log(p)
        return total / len(own)

    expected = Counter((row[0], len(w), *(round(entropy(w, m), 6) if w else None for m in (0, 1))) for row, w in zip(rows, words))
    schema = "doc_id long, text string, is_target boolean"
    for block_bytes in (1000, 1 << 20):
        frame = spark.createDataFrame(rows, schema)
        marks = frame.where("is_target OR is_target IS NULL")
        got = lm_scoring.score_documents(frame, marks, block_bytes=block_bytes).collect()
        digits = [(r.doc_id, r.n_words, *(None if x is None else round(x, 6) for x in r[2:4])) for r in got]
        assert Counter(digits) == expected
    empty = spark.createDataFrame([], schema)
    assert lm_scoring.score_documents(empty, frame).count() == 0


def test_empty_and_widened_tables(spark):
    empty = spark.createDataFrame([], DOCUMENT + ", start long, anchor string, size int, key string")
    wide = spark.createDataFrame([(*r, 1, "x", 2, "k") for r in documents()], empty.schema)
    for step in (quality.filter_documents, simhash.drop_near_duplicates, suffixes.remove_repeats, mixing.mix_documents):
        assert step(empty).count() == 0
        assert step(wide).columns == wide.columns
        assert step(wide).where(F.col("anchor") != "x").count() == 0
    assert not math.isnan(step(wide).count())
