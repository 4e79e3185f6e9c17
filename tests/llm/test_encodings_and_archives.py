"""Round trips of token ids and archives, and neighbours against brute force."""

import os
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from rows import DOCUMENT, documents

from nbflow.llm import neighbours, pieces, token_files, warc


def test_samples_decode_to_their_text_and_differ(spark):
    frame = spark.createDataFrame(documents(), DOCUMENT)
    encoded = pieces.encode_samples(frame, pieces.model_path(), samples=3)
    text = {r[0]: r[1] or "" for r in documents()}
    seen = {}
    for r in encoded.distinct().collect():
        assert r.restored
        seen.setdefault(r.doc_id, set()).add(tuple(r.ids))
    assert set(seen) == set(text) and len(seen[0]) == 3
    assert all(r.text == text[r.doc_id] for r in pieces.decode_samples(encoded, pieces.model_path()).collect())


def test_inclusion_scores_are_unbiased():
    lattices = pieces.Lattices(pieces.Vocabulary(pieces.model_path()))
    found = pieces.sample_segmentations(lattices, ["the cat"] * 4000, np.arange(4000, dtype=np.uint64), 2)
    # Each segmentation weighed by 1 / inclusion probability: the masses sum to 1.
    assert np.mean([sum(np.exp(p - q) for _, p, q in f) for f in found]) == pytest.approx(1, abs=0.05)


def test_token_files(spark, scratch):
    from tokenizers import Tokenizer

    spark.createDataFrame(documents(), DOCUMENT).distinct().write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    start, want = 0, []
    for doc_id, text in sorted({r[0]: r[1] or "" for r in documents()}.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_report(spark, scratch).collect())) == want


@pytest.mark.parametrize("range_bytes", [64, 1000, 1 << 20])
def test_archive_ranges_give_each_record_once(spark, scratch, range_bytes):
    # The third page is made up to hold the gzip magic inside its payload.
    html = ["<p>a</p>", "<p>a</p>", "\x1f\x08" * 90, None, "", "é" * 3000] + [f"page {i}" for i in range(40)]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://x/{i} a", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archive(warc.write_archive(pages, scratch), range_bytes).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        first = next(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert got[i].refers_to == (None if first == i else first)
        assert got[i].payload_digest == warc.payload_digest((h or "").encode())
        assert got[i].payload_bytes == len((h or "").encode())
        assert first != i or bytes(got[i].payload) == (h or "").encode()


def test_few_vectors_are_all_neighbours(spark):
    rows = [(i, np.random.default_rng(i).normal(size=16).tolist()) for i in range(6)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(frame, frame).collect()}
    assert got == {(a, b) for a in range(6) for b in range(6) if a != b}


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=16).tolist()) for i in range(1500)]
    vectors += [(2000 + i, vectors[0][1]) for i in range(30)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16)]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<double>")
    got = {}
    for r in neighbours.nearest(frame.where("vec_id % 100 = 0"), frame).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    known = {i: np.array(v) for i, v in vectors[:-3]}
    assert set(got) == {i for i in known if i % 100 == 0}
    hits = 0
    for q, found in got.items():
        want = sorted((float(np.linalg.norm(v - known[q])), i) for i, v in known.items() if i != q)[:10]
        hits += len({i for _, i in want} & {i for _, i in found.values()})
        assert [k for k, _ in sorted(found.items())] == list(range(1, 11))
    assert hits >= 0.9 * 10 * len(got)
    assert [i for _, (_, i) in sorted(got[0].items())] == list(range(2000, 2010))
