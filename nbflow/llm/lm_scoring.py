"""Scoring documents by the difference of two language models.

One model is estimated on target documents, texts one wants more of, the other
on the whole corpus. A document's score is its cross-entropy under the target
model minus that under the background model, per word (Moore and Lewis, 2010):
the lower, the more it reads like the target.

Both are bigram models over one vocabulary, every word of the corpus. Their
counts grow with the corpus, so no task holds a whole model. Documents are
dealt to blocks and n-grams to shards, both of bounded size. A block sends each
of its different n-grams once to the shard that owns it, however often it
occurs; the shard adds up the counts of all blocks and sends back the totals,
in the order in which the block asked.

Background counts are scaled to the target's size, so smoothing weighs alike in
both. One occurrence is taken off every count. A document is thus not scored by
words that nobody else uses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.llm.passages import word_symbols
from nbflow.plans.common import fresh_dir, materialize
from nbflow.sources.tables import read_table

# Text in a block, on average; a shard then owns about as many n-grams.
BLOCK_BYTES = 16 << 20
# Two n-grams share a hash with a chance of less than 2^-SPARE_BITS, at any size.
SPARE_BITS = 12
# Weight of the word frequencies beside the observed pairs.
SMOOTHING = 20.0

_COUNTS = "block long, shard long, target binary, background binary, vocabulary long, target_words long, background_words long"


class _Block:
    """Words and pairs of neighbouring words of some texts, as hashes of
    ``bits`` bits: even for words, odd for pairs."""

    def __init__(self, texts: pa.ChunkedArray, bits: int) -> None:
        found = [word_symbols((t.as_py() or "").encode("utf-8", "replace")) for t in texts]
        self.sizes = np.array([len(w) for w in found], np.int64)
        words = np.concatenate([np.empty(0, np.uint64), *found])
        self.text = np.repeat(np.arange(len(found)), self.sizes)
        # Places of words that follow another one in their text.
        self.later = np.flatnonzero(self.text[1:] == self.text[:-1]) + 1
        pairs = (words[self.later - 1] * np.uint64(0x9E3779B97F4A7C15) + words[self.later]) * np.uint64(0xD6E8FEB86659FD93)
        pairs = pairs ^ (pairs >> np.uint64(32))
        drop = np.uint64(64 - bits)
        words, pairs = words >> drop & ~np.uint64(1), pairs >> drop | np.uint64(1)
        self.grams, index = np.unique(np.concatenate((words, pairs)), return_inverse=True)
        self.words, self.pairs = index[: len(words)], index[len(words) :]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """Occurrences of each n-gram in the chosen texts."""
        of_word = chosen[self.text]
        index = np.concatenate((self.words[of_word], self.pairs[of_word[self.later]]))
        return np.bincount(index, minlength=len(self.grams))


_PACKER = zstandard.ZstdCompressor(level=1)


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, all lowest bytes first: small numbers and
    small differences take little room."""
    return _PACKER.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T))


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _unpack_all(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.empty(0, np.int64), *map(_unpack, column.to_pylist())]


def _column(table: pa.Table, name: str) -> pa.ChunkedArray:
    """A column of one side of a group, which has no columns if it has no rows."""
    return table[name] if table.num_rows else pa.chunked_array([], pa.null())


def ngram_totals(dealt: DataFrame, marks: DataFrame, shards: int, bits: int) -> DataFrame:
    """Corpus-wide counts of the n-grams of each block, by shard.

    ``dealt`` has ``block, doc_id, text``, ``marks`` has ``block,
    marked_id, is_target``; they meet in the block, so texts move once. ``target`` and ``background``
    follow the order of the block's n-grams. The first row of a shard also
    tells how many words the shard owns, and their occurrences."""

    shard_width = -(-(1 << bits) // shards)

    def ask(key: tuple, texts: pa.Table, marked: pa.Table) -> pa.Table:
        block = _Block(_column(texts, "text"), bits)
        mark = dict(zip(_column(marked, "marked_id").to_pylist(), _column(marked, "is_target").to_pylist()))
        found = [mark.get(i, False) for i in _column(texts, "doc_id").to_pylist()]
        kind = np.array([-1 if t is None else int(t) for t in found])
        shard = (block.grams // np.uint64(shard_width)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)])
        columns = {"grams": block.grams, "target": block.counts(kind == 1), "background": block.counts(kind >= 0)}
        parts = {name: np.split(values, cuts[1:])[: len(cuts)] for name, values in columns.items()}
        parts["grams"] = [np.diff(g, prepend=np.uint64(0)) for g in parts["grams"]]
        return pa.table(
            {"block": pa.array(np.full(len(cuts), key[0].as_py())), "shard": pa.array(shard[cuts])}
            | {name: pa.array(map(_pack, values), pa.binary()) for name, values in parts.items()}
        )

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        asked = [np.cumsum(g) for g in _unpack_all(table["grams"])[1:]]
        ends = np.cumsum([len(g) for g in asked])
        grams, index = np.unique(np.concatenate(asked), return_inverse=True)
        columns, is_word = {"block": table["block"], "shard": table["shard"]}, grams & 1 == 0
        first = np.arange(len(asked)) == 0
        sums = {"vocabulary": is_word.sum() * first}
        for name in ("target", "background"):
            total = np.zeros(len(grams), np.int64)
            np.add.at(total, index, np.concatenate(_unpack_all(table[name])))
            columns[name] = pa.array(map(_pack, np.split(total[index], ends[:-1])), pa.binary())
            sums[f"{name}_words"] = np.maximum(total[is_word] - 1, 0).sum() * first
        return pa.table(columns | {name: pa.array(v, pa.int64()) for name, v in sums.items()})

    asked = dealt.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        ask, "block long, shard long, grams binary, target binary, background binary"
    )
    return asked.groupBy("shard").applyInArrow(add_up, _COUNTS)


def _log_likelihood(block: _Block, counts: np.ndarray, n_words: float, vocabulary: int, smoothing: float) -> np.ndarray:
    """Log probability of every word of a block, given the word before it."""
    # One more for every word and for unknown ones, so that nothing is impossible.
    p = (counts[block.words] + 1) / (n_words + vocabulary + 1)
    before = counts[block.words[block.later - 1]]
    # Counts are lowered, so a pair may outnumber its first word.
    pair = np.minimum(counts[block.pairs], before)
    p[block.later] = (pair + smoothing * p[block.later]) / (before + smoothing)
    return np.log(p)


def score_documents(
    documents: DataFrame,
    marks: DataFrame,
    smoothing: float = SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
    work: str | None = None,
) -> DataFrame:
    """``(doc_id, n_words, target_entropy, background_entropy, difference)``
    for every row of ``documents`` (``doc_id, text``).

    ``marks`` (``doc_id, is_target``) names the target documents. The
    background model learns from these and from all others, except those
    marked NULL, which are only scored. One true mark outweighs others of the
    same document. The entropies are NULL for a text without words."""
    work = work or fresh_dir(documents.sparkSession, "lm-scoring")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, bits = size // block_bytes + 1, min(size.bit_length() + SPARE_BITS, 63)
    # Documents without an id have no marks and may go anywhere.
    seed = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64(F.col("doc_id").cast("string")))
    dealt = documents.select("doc_id", "text", F.pmod(seed, F.lit(parts)).cast("long").alias("block"))
    known = marks.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("is_target").alias("is_target"))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(parts)).cast("long")
    # Columns of its own, as both tables may come from one.
    dealt_marks = known.select(place.alias("block"), F.col("doc_id").alias("marked_id"), "is_target")
    totals = materialize(ngram_totals(dealt, dealt_marks, parts, bits), f"{work}/totals")
    sums = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("vocabulary", "target_words", "background_words")])
    vocabulary, target_words, background_words = sums.first()
    scale = target_words / background_words if target_words and background_words else 1.0

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(texts["text"], bits)
        answers = answers.sort_by("shard") if answers.num_rows else answers
        entropies = []
        for name, n_words, weight in (("target", target_words, 1.0), ("background", background_words, scale)):
            counts = np.maximum(np.concatenate(_unpack_all(_column(answers, name))) - 1, 0) * weight
            log_p = _log_likelihood(block, counts, n_words * weight, vocabulary, smoothing)
            total = np.bincount(block.text, -log_p, minlength=len(block.sizes))
            entropies.append(total / np.maximum(block.sizes, 1))
        empty = block.sizes == 0
        target, background = entropies
        columns = [pa.array(x, mask=empty) for x in (target, background, target - background)]
        names = ["doc_id", "n_words", "target_entropy", "background_entropy", "difference"]
        return pa.table([texts["doc_id"], pa.array(block.sizes), *columns], names=names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        dealt.groupBy("block")
        .cogroup(totals.select("block", "shard", "target", "background").groupBy("block"))
        .applyInArrow(
            score, f"doc_id {kind}, n_words long, target_entropy double, background_entropy double, difference double"
        )
    )


def target_similarity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score every row of ``documents`` against those that ``labels`` calls good."""
    documents = read_table(spark, warehouse, "documents").select("doc_id", "text")
    good = read_table(spark, warehouse, "labels").where(F.col("quality") == 1)
    return score_documents(documents, good.select("doc_id", F.lit(True).alias("is_target")))
