"""Stretches of a document that repeat one group of words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that covers at least ``min_periods`` periods and ``min_words``
words, and that no neighbouring word extends. Generated pages, broken exports
and looping models leave such runs behind.

They are found with a dictionary of basic factors: the factors of length 1, 2,
4, ... of a document get names, equal factors the same name, each length named
from pairs of names of the length before. Where a factor of length L returns
within a window of 2 L words, the distance p <= L to its next occurrence is a
period, and the positions in a row with one such distance form an arithmetic
progression that covers the whole run. Every run with a period up to L that is
long enough for it is found so, and no other stretch is: the next occurrence
of a factor that holds a full period is exactly one period away. A run found
at several lengths counts once. Positions whose factor does not return in the
document are left out of the longer lengths, so ordinary text costs little
more than naming its words and word pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nbflow.llm.slices import text_slices

MIN_WORDS = 24
MIN_PERIODS = 3

_SLICE_BYTES = 4 << 20


def find_runs(words: np.ndarray, owners: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Rows ``(start, length, period)``, sorted by start and period, of all
    runs in the concatenated word numbers of several documents; ``owners``
    holds each word's document. A run of fewer than three periods could lie
    between two lengths of factors, so ``min_periods`` starts at 3."""
    if min_periods < 3:
        raise ValueError("runs need at least three periods")
    words = words.astype(np.int64)
    at = np.arange(len(words))
    key = owners * (int(words.max(initial=0)) + 1) + words  # documents share no factor
    found = []
    size = 1
    while True:
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        gap = np.zeros(len(at), np.int64)
        gap[order[:-1][same]] = np.diff(at[order])[same]
        # Shorter factors say nothing new: the first length that counts finds their periods.
        if size * 2 * min_periods > min_words:
            found.append(_progressions(at, gap, size, min_words, min_periods))
        returns = np.zeros(len(at), bool)
        returns[order[:-1][same]] = returns[order[1:][same]] = True
        name = np.empty(len(at), np.int64)
        name[order] = np.concatenate(([0], np.cumsum(~same)))[: len(at)]
        # The name of a factor of twice the length is the pair of its halves' names.
        at, name = at[returns], name[returns]
        after = np.searchsorted(at, at + size)
        both = after < len(at)
        both[both] = at[after[both]] == at[both] + size
        if not both.any():
            break
        both &= owners[at] == owners[np.minimum(at + 2 * size - 1, len(words) - 1)]
        key = name[both] * (int(name.max(initial=0)) + 1) + name[after[both]]
        at = at[both]
        size *= 2
    runs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(at: np.ndarray, gap: np.ndarray, size: int, min_words: int, min_periods: int) -> np.ndarray:
    """Runs covered by positions in a row whose factor of ``size`` words
    returns after the same distance, up to ``size``."""
    near = (gap > 0) & (gap <= size)
    at, gap = at[near], gap[near]
    if not len(at):
        return np.empty((0, 3), np.int64)
    new = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(gap) != 0)))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    start, period = at[first], gap[first]
    length = at[last] - start + period + size
    long = length >= np.maximum(min_words, min_periods * period)
    return np.column_stack((start, length, period))[long]


def collapse_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)``: the runs of each text as an
    array of ``(start, length, period)`` in words, ordered by start and period,
    and the text without what repeats.

    ``collapsed`` keeps the first period of every run and all words outside
    runs, joined by single spaces; a word that any run repeats is dropped.
    Every row is judged by itself, whatever its ``doc_id``. A NULL, empty or
    blank text has no words, no runs and an empty ``collapsed``. Other columns
    are not read."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                # Splitting bytes knows the six ASCII white-space characters only.
                texts = [(t or b"").split() for t in part.column("text").cast(pa.binary()).to_pylist()]
                counts = np.array([len(t) for t in texts], np.int64)
                ends = np.cumsum(counts)
                numbers = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
                runs = find_runs(numbers, np.repeat(np.arange(len(texts)), counts), min_words, min_periods)
                owners = np.searchsorted(ends, runs[:, 0], side="right")
                # +1 where a repetition begins, -1 where it ends.
                steps = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
                np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(steps[:-1]) == 0
                for d in np.unique(owners).tolist():
                    texts[d] = [w for w, k in zip(texts[d], kept[ends[d] - counts[d] : ends[d]].tolist()) if k]
                firsts = np.searchsorted(owners, np.arange(len(texts) + 1))
                starts = runs[:, 0] - (ends - counts)[owners]
                lists = pa.ListArray.from_arrays(
                    pa.array(firsts, pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array(c, pa.int64()) for c in (starts, runs[:, 1], runs[:, 2])], fields=list(run_type)
                    ),
                )
                collapsed = pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), lists, collapsed],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    runs = "runs array<struct<start long, length long, period long>>"
    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, n_words long, {runs}, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, then the smallest start and period; NULL
    if there is none. Periods are compared as fractions, without rounding."""

    def before(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
            a["period"] - b["period"]
        )

    return F.try_element_at(F.array_sort(runs, lambda a, b: F.signum(before(a, b)).cast("int")), F.lit(1))


def run_report(documents: DataFrame) -> DataFrame:
    """Each document's number of runs and strongest run, with digests of all
    its runs (a line ``start,length,period`` each) and of its collapsed text."""
    best = strongest_run(F.col("runs"))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    judged = collapse_runs(documents).withColumn("best", best)
    return judged.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
