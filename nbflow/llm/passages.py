"""Finding where long passages repeat, across a corpus of any size.

A document is a sequence of symbols (bytes or words). Two windows of
``window`` symbols can only be equal if the smallest hash among their
``gram``-symbol parts is equal. That hash, the window's anchor, sends equal
windows to the same place. Neighbouring windows mostly share their anchor, so
they travel as one run, a few numbers for dozens of windows.

Runs that are equal as a whole are settled here, by a sort: copies of any
number never meet in one task's memory. Different runs with one anchor may
still share some windows; their text goes to shards, one per task, where an
index looks into them.

A short string that many documents have in different surroundings gives all of
them one anchor. Such a large group can be split by the smallest hash among
longer parts of each window, which reach beyond the string: equal windows
still meet, others go to different shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PASSAGE_SCHEMA = pa.schema(
    [("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("copied", pa.bool_()), ("passage", pa.binary())]
)

# Runs with one anchor from which on their group is split, and from which on
# each window goes its own way.
LARGE_GROUP = 1 << 13
HUGE_GROUP = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_SYMBOLS = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """The first ``size`` powers of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return [p[:size] for p in _powers]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RangeHash:
    """64-bit hashes of any ranges of a symbol sequence."""

    def __init__(self, symbols: np.ndarray) -> None:
        power, self.inverse = _power_tables(len(symbols) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols * power[:-1], dtype=np.uint64)))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def byte_symbols(text: bytes) -> np.ndarray:
    return _BYTE_SYMBOLS[np.frombuffer(text, np.uint8)]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a UTF-8 text, split at ASCII white space."""
    b = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], (b != 32) & ((b < 9) | (b > 13)), [False]))
    change = np.flatnonzero(inside[1:] != inside[:-1])
    return change[::2], change[1::2]


def word_symbols(text: bytes) -> np.ndarray:
    starts, ends = word_bounds(text)
    return RangeHash(byte_symbols(text)).of(starts, ends)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach : width - reach + n])


def window_runs(symbols: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray] | None:
    """Runs of neighbouring windows with one anchor: ``anchor``, ``run`` (hash
    of the run's symbols), ``start``, ``end``, and ``inner``, True if the
    anchor may occur twice in the run. None for a text shorter than a window."""
    n = len(symbols)
    if n < window:
        return None
    hashes = RangeHash(symbols)
    # The upper 48 bits are the hash; the lower 16 tell the place of the first
    # and of the last part with the smallest hash.
    low_bits = np.uint64(0xFFFF)
    grams = hashes.of(slice(0, n - gram + 1), slice(gram, n + 1)) & ~low_bits
    place = np.arange(len(grams), dtype=np.uint64) & low_bits
    left = _sliding_min(grams | place, window - gram + 1)
    right = _sliding_min(grams | (low_bits - place), window - gram + 1)
    anchor = left >> np.uint64(16)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], len(anchor)) - 1
    ends = last + window
    twice = (left[first] & low_bits) != low_bits - (right[last] & low_bits)
    wraps = first >> 16 != ends >> 16
    return {"anchor": anchor[first], "run": hashes.of(first, ends), "start": first, "end": ends, "inner": twice | wraps}


def repeated_runs(
    documents: DataFrame, symbols: Callable[[bytes], np.ndarray], window: int, gram: int
) -> DataFrame:
    """Runs that repeat, or may share windows with another run.

    ``documents`` has a long ``doc_id`` and ``text``. Returns ``doc_id, start,
    end, anchor`` and three flags: ``later``, an equal run starts earlier;
    ``copied``, an equal run exists elsewhere; ``open``, its windows have to be
    looked up among other runs. ``part`` is 0, or the length of the parts by
    which a large group is to be split. Rows that repeat a document count as one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = window_runs(symbols((text.as_py() or "").encode("utf-8", "replace")), window, gram)
                if found:
                    place = (found["start"] << 31 | (found["end"] - found["start"])) << 1 | found["inner"]
                    parts.append((np.full(len(place), doc_id), found["anchor"].view("i8"), found["run"].view("i8"), place))
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "anchor", "run", "place"])

    known = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    runs = known.mapInArrow(run, "doc_id long, anchor long, run long, place long")
    here = F.struct("doc_id", "place")
    same = Window.partitionBy("anchor", "run").orderBy("doc_id", "place")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    near = Window.partitionBy("anchor")
    first, last = F.first(here).over(whole), F.last(here).over(whole)
    size = F.count(F.lit(1)).over(near)
    judged = runs.select(
        "*",
        (first != here).alias("later"),
        (first != last).alias("copied"),
        ((F.min("run").over(near) != F.max("run").over(near)) | (F.col("place") % 2 == 1)).alias("mixed"),
        F.when(size >= HUGE_GROUP, window).when(size >= LARGE_GROUP, window * 7 // 8).otherwise(0).alias("part"),
    )
    start = F.shiftright("place", 32)
    return judged.where(F.col("copied") | F.col("mixed")).select(
        "doc_id",
        start.alias("start"),
        (start + F.shiftright("place", 1).bitwiseAND(F.lit((1 << 31) - 1))).alias("end"),
        "anchor",
        "later",
        "copied",
        (F.col("mixed") & ~F.col("later")).alias("open"),
        "part",
    )


def split_runs(symbols: np.ndarray, window: int, runs: pa.StructArray) -> pa.StructArray:
    """``runs`` of one document (``start, end, anchor, copied, part``), those
    with a ``part`` replaced by shorter runs with anchors of that length."""
    columns = [runs.field(k).to_numpy(zero_copy_only=False) for k in range(5)]
    whole = columns[4] == 0
    pieces = [[c[whole] for c in columns]]
    for start, end, _, copied, part in zip(*(c[~whole].tolist() for c in columns)):
        found = window_runs(symbols[start:end], window, part)
        n = len(found["start"])
        places = (found["start"] + start, found["end"] + start, found["anchor"].view("i8"))
        pieces.append([*places, np.full(n, copied), np.full(n, part)])
    arrays = [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*pieces), runs.type)]
    return pa.StructArray.from_arrays(arrays, fields=list(runs.type))


def open_passages(
    documents: DataFrame,
    runs: DataFrame,
    cut: Callable[[bytes, list, list], list[bytes]],
    symbols: Callable[[bytes], np.ndarray] | None = None,
    window: int = 0,
) -> DataFrame:
    """Text of the open ``runs``: ``(anchor, doc_id, start, copied, passage)``.

    ``cut(text, starts, ends)`` returns the passages of a document. Large
    groups are split if ``symbols`` and ``window`` are given."""
    wanted = (
        runs.where("open")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", "anchor", "copied", "part"))).alias("_runs"))
    )
    joined = documents.join(wanted, F.col("doc_id") == F.col("_doc")).select("_doc", "text", "_runs").distinct()
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                runs_here = batch.column(2)[i].values
                text = (batch.column(1)[i].as_py() or "").encode("utf-8", "replace")
                if symbols and pc.any(pc.greater(runs_here.field(4), 0)).as_py():
                    runs_here = split_runs(symbols(text), window, runs_here)
                starts, ends, anchors, copied = (runs_here.field(k) for k in range(4))
                own = pa.array(np.full(len(starts), batch.column(0)[i].as_py()), pa.int64())
                passages = pa.array(cut(text, starts.to_pylist(), ends.to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([anchors, own, starts, copied, passages], schema=PASSAGE_SCHEMA)

    return joined.mapInArrow(run, "anchor long, doc_id long, start long, copied boolean, passage binary")


def spans_by_document(spans: DataFrame) -> DataFrame:
    """``(_doc, _spans)``: the sorted ``(start, end)`` spans of each document."""
    return spans.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans")
    )


def merged_spans(starts: np.ndarray, ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Union of spans sorted by start, cut to ``size``; touching spans join."""
    if not len(starts):
        return []
    reach = np.maximum.accumulate(ends)
    new = np.append(True, starts[1:] > reach[:-1])
    lows, highs = starts[new], reach[np.append(new[1:], True)]
    return [(a, min(b, size)) for a, b in zip(lows.tolist(), highs.tolist()) if a < size]


def span_batch(doc_ids: np.ndarray, hits: np.ndarray, window: int) -> pa.RecordBatch:
    """``doc_id, start, end`` of what the windows at ``hits`` cover, given the
    document of each, with neighbours side by side."""
    new = np.append(True, (doc_ids[1:] != doc_ids[:-1]) | (np.diff(hits) > window) | (np.diff(hits) < 0))[: len(hits)]
    last = np.append(new[1:], True)[: len(hits)]
    columns = (doc_ids[new], hits[new], hits[last] + window)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "end"])
