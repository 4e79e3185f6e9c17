"""Removing word passages that occur more than once, with an FM-index.

Every word in a window of ``window`` words that occurs anywhere else is
removed, all occurrences alike. Runs of equal windows come from
``passages``. What they leave open is settled per shard: the shard's passages
form a compressed full-text index, and the passages are streamed through it.

The index is a Burrows-Wheeler transform held in a wavelet matrix: one bit a
word and level, with a count every 64 bits. Backward search extends a match
word by word to the left; the longest match that ends at a word and has a
second occurrence is the word's matching statistic. Statistics that reach the
window mark a repeated window. All words of a block are searched in step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.llm.passages import (
    PASSAGE_SCHEMA,
    merged_spans,
    open_passages,
    repeated_runs,
    span_batch,
    spans_by_document,
    word_bounds,
    word_symbols,
)
from nbflow.plans.common import fresh_dir, materialize
from nbflow.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
# Words searched in step.
SEARCH_BLOCK = 1 << 19


class WaveletMatrix:
    """Counts of any symbol before any place of a sequence, in few bits."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = max(1, int(symbols.max(initial=0)).bit_length())
        self.bits, self.counts, self.zeros = [], [], []
        # Where each symbol's own places begin after the last level.
        self.base = np.zeros(1 << self.levels, np.int64)
        values = np.arange(1 << self.levels)
        for level in range(self.levels - 1, -1, -1):
            bit = (symbols >> level & 1).astype(bool)
            padded = np.zeros((len(bit) // 64 + 1) * 64, bool)
            padded[: len(bit)] = bit
            words = np.packbits(padded, bitorder="little").view("<u8")
            self.bits.append(words)
            self.counts.append(np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1])))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate((symbols[~bit], symbols[bit]))
            self.base = self._down(len(self.bits) - 1, values >> level & 1, self.base)

    def _down(self, k: int, bit: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Places one level down, for symbols with this bit."""
        below = self.bits[k][at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        ones = self.counts[k][at >> 6] + np.bitwise_count(below)
        return np.where(bit == 1, self.zeros[k] + ones, at - ones)

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often symbols[i] occurs before at[i]."""
        for k in range(self.levels):
            at = self._down(k, symbols >> (self.levels - 1 - k) & 1, at)
        return at - self.base[symbols]


def _suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols at least."""
    rank, reach = symbols.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[: max(0, len(rank) - reach)] = rank[reach:] + 1
        key = rank * (len(rank) + int(symbols.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.append(False, key[order][1:] != key[order][:-1])
        reach *= 2
        if reach >= depth or new.sum() == len(rank) - 1:
            return order
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)


class FmIndex:
    """Full-text index of a sequence of symbols from 0 up."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.size = len(symbols)
        self.less = np.concatenate(([0], np.cumsum(np.bincount(symbols)))).astype(np.int64)
        self.matrix = WaveletMatrix(symbols[_suffix_array(symbols, depth) - 1])

    def matching_statistics(self, symbols: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
        """For each place in ``ends``, the length, up to ``most``, of the
        longest match of ``symbols`` that ends there and occurs twice."""
        # The last word alone; before it, the match grows to the left.
        symbol = symbols[ends]
        low, high = self.less[symbol], self.less[symbol + 1]
        alive = np.flatnonzero((high - low >= 2) & (symbol > 0))
        low, high = low[alive], high[alive]
        length = np.zeros(len(ends), np.int64)
        length[alive] = 1
        for step in range(1, most):
            alive_in = ends[alive] - step >= 0
            alive, low, high = alive[alive_in], low[alive_in], high[alive_in]
            symbol = symbols[ends[alive] - step]
            low = self.less[symbol] + self.matrix.rank(symbol, low)
            high = self.less[symbol] + self.matrix.rank(symbol, high)
            twice = (high - low >= 2) & (symbol > 0)
            alive, low, high = alive[twice], low[twice], high[twice]
            if not len(alive):
                break
            length[alive] = step + 1
        return length


def repeated_windows(passages: list[bytes], asked: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur twice or more in all passages, as passage number and
    place in it. Passages not ``asked`` about are only indexed."""
    hashes = [word_symbols(p) for p in passages]
    sizes = np.array([len(h) for h in hashes])
    offsets = np.concatenate(([0], np.cumsum(sizes + 1)))
    # Words become numbers from 1 up; 0 stands after each passage.
    inside = np.ones(offsets[-1], bool)
    inside[offsets[1:] - 1] = False
    symbols = np.zeros(offsets[-1], np.int64)
    symbols[inside] = np.unique(np.concatenate(hashes), return_inverse=True)[1] + 1
    index = FmIndex(symbols, window)
    ends = [np.arange(offsets[i] + window - 1, offsets[i] + sizes[i]) for i in np.flatnonzero(asked)]
    places = np.concatenate(ends) if ends else np.empty(0, np.int64)
    hits = [
        part[index.matching_statistics(symbols, part, window) == window] - window + 1
        for part in np.split(places, range(SEARCH_BLOCK, len(places), SEARCH_BLOCK))
    ]
    found = np.concatenate(hits)
    owner = np.searchsorted(offsets, found, side="right") - 1
    return owner, found - offsets[owner]


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS, work: str | None = None) -> DataFrame:
    """``(doc_id, start, end)``: spans of words that lie in repeated windows.

    ``doc_id`` is an integer; spans of a document may overlap."""
    work = work or fresh_dir(documents.sparkSession, "substrings")
    runs = materialize(repeated_runs(documents, word_symbols, window, ANCHOR_WORDS), f"{work}/runs")

    def cut(text: bytes, starts: list, ends: list) -> list[bytes]:
        lows, highs = word_bounds(text)
        return [text[lows[a] : highs[b - 1]] for a, b in zip(starts, ends)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), PASSAGE_SCHEMA)
        if table.num_rows:
            doc_ids, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
            passage, hits = repeated_windows(table["passage"].to_pylist(), ~table["copied"].to_numpy(), window)
            yield span_batch(doc_ids[passage], starts[passage] + hits, window)

    shards = open_passages(documents, runs, cut).repartition("anchor")
    partial = shards.mapInArrow(search, "doc_id long, start long, end long")
    return runs.where("copied").select("doc_id", "start", "end").unionByName(partial)


def passage_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per row of the ``documents`` table: its words, how many lie in repeated
    windows, and a digest of the others joined by single spaces."""
    documents = read_table(spark, warehouse, "documents").select("doc_id", "text")
    spans = spans_by_document(repeated_spans(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(*batch.columns):
                words, removed = (text.as_py() or "").encode("utf-8", "replace").split(), []
                n_words = len(words)
                if own.is_valid:
                    removed = merged_spans(*(own.values.field(k).to_numpy() for k in range(2)), n_words)
                for a, b in reversed(removed):
                    del words[a:b]
                digest = hashlib.sha256(b" ".join(words)).hexdigest()
                rows.append((doc_id.as_py(), n_words, n_words - len(words), digest))
            names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    joined = documents.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")
