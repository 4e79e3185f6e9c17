"""Removing repeated byte strings by external suffix sorting.

Every byte that lies in a ``window``-byte string which also starts earlier in
the corpus is removed, so the first occurrence of a passage stays. Runs of
equal windows come from ``passages``; what they leave open is settled by a
suffix array per shard.

The suffixes of a shard are sorted by induction. Only those at which a rising
text begins (leftmost S-type suffixes) are compared; the order of all others
follows from theirs, in one sweep up and one down the alphabet. Between the
sweeps suffixes wait in one queue per first byte. As a sweep hands them on in
sorted order, each queue is a priority queue without comparisons, and it
moves to disk in large blocks once it is long. The text and every array as
long as it lie in mapped files, unless they are short, and are worked on block
by block, so a shard may be far larger than memory. Comparisons and common prefixes stop at
``window`` bytes, since longer ones make no difference.
"""

from __future__ import annotations

import hashlib
import io
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.llm.passages import (
    byte_symbols,
    merged_spans,
    open_passages,
    repeated_runs,
    span_batch,
    spans_by_document,
)
from nbflow.plans.common import fresh_dir, materialize
from nbflow.sources.tables import read_table

WINDOW_BYTES = 100
ANCHOR_BYTES = 24
# Suffixes that a sweep handles at once. Arrays and shards of up to 16 times as
# many bytes stay in memory.
QUEUE_BLOCK = 1 << 20


class DiskArray:
    """An array that grows, in an unnamed file once it is long."""

    def __init__(self, dtype: type = np.int64, size: int = 0, block: int = QUEUE_BLOCK) -> None:
        self.dtype, self.most = np.dtype(dtype), 16 * block
        n_bytes = size * self.dtype.itemsize
        self.file = io.BytesIO(bytes(n_bytes)) if n_bytes <= self.most else tempfile.TemporaryFile()
        if n_bytes > self.most:
            self.file.truncate(n_bytes)

    def write(self, data: bytes | np.ndarray) -> None:
        self.file.write(data)
        if isinstance(self.file, io.BytesIO) and self.file.tell() > self.most:
            held, self.file = self.file, tempfile.TemporaryFile()
            self.file.write(held.getbuffer())

    def __array__(self, dtype: type | None = None, copy: bool | None = None) -> np.ndarray:
        if isinstance(self.file, io.BytesIO):
            return np.frombuffer(self.file.getbuffer(), self.dtype)
        self.file.flush()
        return np.memmap(self.file, self.dtype, "r+").view(np.ndarray)


class SuffixQueue:
    """Suffixes in arrival order; full blocks wait in an unnamed file."""

    def __init__(self, block: int = QUEUE_BLOCK, most: int = QUEUE_BLOCK) -> None:
        self.block, self.most, self.tail, self.waiting = block, most, [], 0
        self.file, self.stored = None, 0

    def push(self, suffixes: np.ndarray) -> None:
        self.tail.append(suffixes)
        self.waiting += len(suffixes)
        if self.waiting >= self.most:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(8 * self.stored)
            self.file.write(np.concatenate(self.tail).tobytes())
            self.stored, self.tail, self.waiting = self.stored + self.waiting, [], 0

    def __len__(self) -> int:
        return self.stored + self.waiting

    def read(self, start: int, end: int) -> np.ndarray:
        """Suffixes start..end of those that arrived."""
        parts = []
        if start < self.stored:
            self.file.seek(8 * start)
            parts.append(np.frombuffer(self.file.read(8 * (min(end, self.stored) - start)), np.int64))
        if end > self.stored:
            if len(self.tail) > 1:
                self.tail = [np.concatenate(self.tail)]
            parts.append(self.tail[0][max(0, start - self.stored) : end - self.stored])
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    def blocks(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """All suffixes, those that arrive while reading included (forwards)."""
        if backwards:
            for end in range(len(self), 0, -self.block):
                yield self.read(max(0, end - self.block), end)[::-1]
            return
        at = 0
        while at < len(self):
            end = min(len(self), at + self.block)
            yield self.read(at, end)
            at = end


def _key(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as one big-endian number."""
    every_place = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    return every_place[places].astype(np.uint64)


def _sorted_seeds(text: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """``seeds`` in the order of their next ``depth`` bytes, eight at a time;
    only those still equal are looked at again."""
    group = np.zeros(len(seeds), np.int64)
    tied = np.arange(len(seeds))
    for at in range(0, depth, 8):
        if not len(tied):
            break
        key = _key(text, seeds[tied] + at)
        order = np.lexsort((key, group[tied]))
        seeds[tied], key, own = seeds[tied][order], key[order], group[tied]
        new = np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))
        group[tied] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
    return seeds


def _sort_seeds(
    text: np.ndarray, seeds: np.ndarray, spare: np.ndarray, a: int, b: int, at: int, depth: int, block: int
) -> None:
    """Sort seeds[a:b], equal in their first ``at`` bytes. More than a block
    are first dealt out by their next byte, through the same part of ``spare``."""
    if b - a < 2 or at >= depth:
        return
    if b - a <= block:
        seeds[a:b] = _sorted_seeds(text, seeds[a:b] + at, depth - at) - at
        return
    counts = _first_bytes(text, seeds[a:b], at, block)
    ends = a + np.cumsum(counts)
    free = ends - counts
    for start in range(a, b, block):
        part = seeds[start : min(b, start + block)]
        byte = text[part + at]
        here = np.bincount(byte, minlength=256)
        places = np.repeat(free - np.cumsum(here) + here, here) + np.arange(len(part))
        spare[places] = part[np.argsort(byte, kind="stable")]
        free += here
    seeds[a:b] = spare[a:b]
    for low, high in zip((ends - counts).tolist(), ends.tolist()):
        _sort_seeds(text, seeds, spare, low, high, at + 1, depth, block)


def _first_bytes(text: np.ndarray, suffixes: np.ndarray, at: int, block: int) -> np.ndarray:
    """How many suffixes have each byte ``at`` places after their start."""
    counts = np.zeros(256, np.int64)
    for start in range(0, len(suffixes), block):
        counts += np.bincount(text[suffixes[start : start + block] + at], minlength=256)
    return counts


def suffix_order(text: np.ndarray, depth: int, block: int = QUEUE_BLOCK) -> Iterator[np.ndarray]:
    """All suffixes of ``text`` in descending order of their first ``depth``
    bytes, in blocks. ``text`` is followed by ``depth`` + 8 zeros at least,
    which do not count as suffixes."""
    n = len(text) - depth - 8
    # S-type: smaller than the next suffix. Equal bytes take the type of the next change.
    s_type = np.asarray(DiskArray(bool, n + 1, block))
    s_type[n], after = True, False
    for end in range(n, 0, -block):
        start = max(0, end - block)
        rise = text[start + 1 : end + 1].astype(np.int16) - text[start:end]
        change = np.flatnonzero(rise)
        s_type[start:end] = np.append(rise[change] > 0, after)[np.searchsorted(change, np.arange(end - start))]
        after = s_type[start]
    found = DiskArray(block=block)
    for start in range(1, n, block):
        end = min(n, start + block)
        found.write(np.flatnonzero(s_type[start:end] & ~s_type[start - 1 : end - 1]) + start)
    seeds = np.asarray(found)
    spare = np.asarray(DiskArray(np.int64, len(seeds), block)) if len(seeds) > block else seeds
    _sort_seeds(text, seeds, spare, 0, len(seeds), 0, depth, block)
    cuts_of_seeds = np.append(0, np.cumsum(_first_bytes(text, seeds, 0, block))).tolist()
    # In a large shard each of the many queues keeps little in memory.
    most = block if n <= 16 * block else block // 16
    up = [SuffixQueue(block, most) for _ in range(256)]
    down = [SuffixQueue(block, most) for _ in range(256)]

    def hand_on(suffixes: np.ndarray, queues: list[SuffixQueue], kind: bool) -> None:
        """Queue the suffixes one byte longer, if they are of this type."""
        before = suffixes[suffixes > 0] - 1
        before = before[s_type[before] == kind]
        byte = text[before]
        order = np.argsort(byte, kind="stable")
        before, byte = before[order], byte[order]
        cuts = np.flatnonzero(np.append(True, byte[1:] != byte[:-1])) if len(byte) else []
        for a, b in zip(cuts, [*cuts[1:], len(byte)]):
            queues[byte[a]].push(before[a:b])

    if n:
        if not s_type[n - 1]:
            up[text[n - 1]].push(np.array([n - 1]))
    for byte in range(256):
        for part in up[byte].blocks():
            hand_on(part, up, False)
        a, b = cuts_of_seeds[byte : byte + 2]
        for at in range(a, b, block):
            hand_on(seeds[at : min(b, at + block)], up, False)
    for byte in range(255, -1, -1):
        for part in down[byte].blocks():
            hand_on(part, down, True)
            yield part
        for part in up[byte].blocks(backwards=True):
            hand_on(part, down, True)
            yield part
        up[byte] = down[byte] = None


def _equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` bytes at a[i] and b[i] agree."""
    same = np.arange(len(a))
    for at in range(0, size, 8):
        at = min(at, size - 8)
        same = same[_key(text, a[same] + at) == _key(text, b[same] + at)]
    out = np.zeros(len(a), bool)
    out[same] = True
    return out


def later_windows(
    passages: Iterable[bytes],
    doc_ids: np.ndarray | DiskArray,
    starts: np.ndarray | DiskArray,
    window: int,
    block: int = QUEUE_BLOCK,
) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also start earlier, as passage number and place in it.

    ``doc_ids`` and ``starts`` tell where each passage stands; they may grow
    while ``passages`` is read."""
    stored, bounds, size = DiskArray(np.uint8, 0, block), DiskArray(block=block), 0
    bounds.write(bytes(8))
    for passage in passages:
        stored.write(passage + b"\0")
        size += len(passage) + 1
        bounds.write(size.to_bytes(8, "little"))
    stored.write(bytes(window + 8))
    text, offsets, doc_ids, starts = map(np.asarray, (stored, bounds, doc_ids, starts))
    is_later = np.asarray(DiskArray(bool, len(text), block))

    def owner(places: np.ndarray) -> np.ndarray:
        return np.searchsorted(offsets, places, side="right") - 1

    def settle(run: np.ndarray) -> np.ndarray:
        """Mark all but the earliest of each group of equal windows, which lie
        side by side. The last group may go on: its earliest is returned."""
        new = np.append(True, ~_equal(text, run[1:], run[:-1], window))
        groups, last = np.cumsum(new), run[-1:]
        many = ~(new & np.append(new[1:], True))
        run, groups = run[many], groups[many]
        own = owner(run)
        rank = np.lexsort((run - offsets[own] + starts[own], doc_ids[own], groups))
        run, groups = run[rank], groups[rank]
        again = np.append(False, groups[1:] == groups[:-1])[: len(run)]
        is_later[run[again]] = True
        return last if new[-1] else run[~again][-1:]

    held, waiting = [], 0
    for part in suffix_order(text, window, block):
        # Only places from which a whole window stays inside its passage.
        held.append(part[part + window < offsets[owner(part) + 1]])
        waiting += len(held[-1])
        if waiting > block:
            held, waiting = [settle(np.concatenate(held))], 1
    if waiting:
        settle(np.concatenate(held))
    numbers, places = DiskArray(block=block), DiskArray(block=block)
    for start in range(0, len(text), block):
        found = np.flatnonzero(is_later[start : start + block]) + start
        own = owner(found)
        numbers.write(own)
        places.write(found - offsets[own])
    return np.asarray(numbers), np.asarray(places)


def repeated_spans(documents: DataFrame, window: int = WINDOW_BYTES, work: str | None = None) -> DataFrame:
    """``(doc_id, start, end)``: byte spans that repeat an earlier string.

    Earlier means a smaller ``doc_id``, or an earlier place in one document.
    ``doc_id`` is an integer; spans of a document may overlap."""
    work = work or fresh_dir(documents.sparkSession, "suffixes")
    runs = materialize(repeated_runs(documents, byte_symbols, window, ANCHOR_BYTES), f"{work}/runs")

    def cut(text: bytes, starts: list, ends: list) -> list[bytes]:
        return [text[a:b] for a, b in zip(starts, ends)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, starts = DiskArray(), DiskArray()

        def passages() -> Iterator[bytes]:
            for batch in batches:
                doc_ids.write(batch["doc_id"].to_numpy())
                starts.write(batch["start"].to_numpy())
                yield from batch["passage"].to_pylist()

        passage, hits = later_windows(passages(), doc_ids, starts, window)
        doc_ids, starts = np.asarray(doc_ids), np.asarray(starts)
        for at in range(0, len(hits), QUEUE_BLOCK):
            own = passage[at : at + QUEUE_BLOCK]
            yield span_batch(doc_ids[own], starts[own] + hits[at : at + QUEUE_BLOCK], window)

    shards = open_passages(documents, runs, cut, byte_symbols, window).repartition("anchor")
    partial = shards.mapInArrow(search, "doc_id long, start long, end long")
    return runs.where("later").select("doc_id", "start", "end").unionByName(partial)


def _with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    return documents.join(spans_by_document(spans), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")


def _kept(text: str | None, spans: pa.ListScalar) -> tuple[bytes, list[bytes], list[tuple[int, int]]]:
    """A text's bytes, those that stay, and the removed spans."""
    data = (text or "").encode("utf-8", "replace")
    if not spans.is_valid:
        return data, [data], []
    starts, ends = (spans.values.field(k).to_numpy() for k in range(2))
    removed = merged_spans(starts, ends, len(data))
    cuts = [0, *(x for span in removed for x in span), len(data)]
    return data, [data[a:b] for a, b in zip(cuts[::2], cuts[1::2])], removed


def remove_repeats(documents: DataFrame, window: int = WINDOW_BYTES, work: str | None = None) -> DataFrame:
    """``documents`` with repeated strings cut out of ``text``.

    A cut inside a character drops the rest of it. NULL and short texts stay
    as they are; a text that repeats as a whole becomes empty."""
    joined = _with_spans(documents, repeated_spans(documents, window, work))
    at, spans_at = joined.columns.index("text"), len(joined.columns) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                b"".join(_kept(t.as_py(), s)[1]).decode("utf-8", "ignore") if s.is_valid else t.as_py()
                for t, s in zip(batch.column(at), batch.column(spans_at))
            ]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return joined.mapInArrow(run, documents.schema)


def repeat_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per row of the ``documents`` table: its bytes, how many are removed, in
    how many spans, and a digest of what stays."""
    documents = read_table(spark, warehouse, "documents").select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*batch.columns):
                data, parts, removed = _kept(text.as_py(), spans)
                digest = hashlib.sha256(b"".join(parts)).hexdigest()
                rows.append((doc_id.as_py(), len(data), sum(b - a for a, b in removed), len(removed), digest))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    return _with_spans(documents, repeated_spans(documents)).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
