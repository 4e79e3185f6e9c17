"""Token ids of a corpus as Parquet files for selective reads.

A file holds one row per document, ``doc_id``, ``n_tokens`` and the list
``ids``, in ascending ``doc_id`` order within and across files. Ids are
delta-encoded, row groups and pages are small, and the writer adds page
indexes, so a reader that wants some documents, or only their lengths, skips
the other pages and columns.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nbflow.plans.common import fresh_dir
from nbflow.sources.tables import read_table

END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
WRITER_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",  # DELTA_BINARY_PACKED for integers without a dictionary
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
}

# Distinct pieces of text whose ids a worker remembers.
_REMEMBERED = 400_000
# The tokenizer never joins a space and what follows it to what stands before.
_PIECE_START = re.compile(r"(?= \S)")
_UNEVEN_SPACE = re.compile(r" (?=\s|\Z)")


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    Such a tokenizer splits a text before a space that a visible character
    follows, and encodes the parts on their own. The ids of the parts can thus
    be looked up, which is several times faster on natural text. They lie in one
    array, and the pieces that were not used for longest are forgotten first.
    A text that names a special token is encoded as a whole."""

    def __init__(self, path: str, remembered: int = _REMEMBERED) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        self.turn = 0
        self._keep([], np.empty(0, np.int64), np.empty(0, np.int32))

    def _keep(self, pieces: list, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.index = dict(zip(pieces, range(len(pieces))))
        self.lengths, self.ids = lengths, ids
        self.starts = np.cumsum(lengths) - lengths
        self.used = np.full(len(pieces), self.turn)

    def _pieces(self, text: str) -> list:
        """Keys of a text's pieces. All but the first begin with a space: the key
        leaves it out. The first one's key is a tuple, to tell it from those."""
        if any(s in text for s in self.special):
            return [(text,)]
        if _UNEVEN_SPACE.search(text):
            first, *others = _PIECE_START.split(text)
            return [(first,), *[x[1:] for x in others]]
        own = text.split(" ")
        own[0] = (own[0],)
        return own

    def _gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of remembered pieces one after another, and the number of each."""
        lengths = self.lengths[numbers]
        shift = self.starts[numbers] - (np.cumsum(lengths) - lengths)
        return self.ids[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths

    def _learn(self, pieces: list) -> None:
        texts = [x[0] if isinstance(x, tuple) else " " + x for x in pieces]
        encoded = []
        for at in range(0, len(texts), 50_000):
            part = self.tokenizer.encode_batch_fast(texts[at : at + 50_000], add_special_tokens=False)
            encoded += [e.ids for e in part]
        self.index.update(zip(pieces, range(len(self.index), len(self.index) + len(pieces))))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.int32, lengths.sum()))
        self.used = np.append(self.used, np.full(len(pieces), self.turn))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated ids of the texts, and the number of ids of each."""
        self.turn += 1
        if len(self.index) > self.remembered:
            recent = np.sort(np.argsort(-self.used, kind="stable")[: self.remembered // 2])
            keys = list(self.index)
            ids, lengths = self._gather(recent)
            self._keep([keys[i] for i in recent.tolist()], lengths, ids)
        own = list(map(self._pieces, texts))
        counts = np.fromiter(map(len, own), np.int64, len(own))
        pieces = list(chain.from_iterable(own))
        numbers = np.fromiter(map(self.index.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(numbers < 0).tolist()
        if unknown:
            self._learn(list(dict.fromkeys(pieces[i] for i in unknown)))
            numbers[unknown] = [self.index[pieces[i]] for i in unknown]
        self.used[numbers] = self.turn
        ids, lengths = self._gather(numbers)
        return ids, np.add.reduceat(lengths, np.cumsum(counts) - counts) if len(texts) else lengths


_ENCODERS: dict[str, PieceEncoder] = {}


def encode_documents(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, n_tokens, ids)``: token ids of each text, NULL being empty,
    followed by ``end_id``. Row order is kept."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer_path not in _ENCODERS:
            _ENCODERS[tokenizer_path] = PieceEncoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, counts = _ENCODERS[tokenizer_path].encode([t or "" for t in part.column(1).to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                ends = np.concatenate(([0], np.cumsum(counts + 1))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts + 1, pa.int64()), lists], names=["doc_id", "n_tokens", "ids"]
                )

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids array<int>")


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``documents`` to ``folder`` in ``doc_id`` order
    (NULL first; rows that share a ``doc_id`` stay next to each other)."""
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encode_documents(ordered, tokenizer_path, end_id).write.options(**WRITER_OPTIONS).parquet(folder)


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files:
    ``start`` counts the ids of all documents before it."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                names=["file", "doc_id", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.parquet(folder)
    kind = stored.schema["doc_id"].dataType.simpleString()
    rows = stored.select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids").mapInArrow(
        check, f"file string, doc_id {kind}, n_tokens long, ids_crc32 long"
    )
    # Ids before a file, from the totals of all files; then those before it in its file.
    files = stored.groupBy(F.col("_metadata.file_name").alias("_file")).agg(
        F.sum("n_tokens").alias("_total"), F.min("doc_id").alias("_first")
    )
    before = F.sum("_total").over(Window.orderBy("_first", "_file")) - F.col("_total")
    within = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = rows.join(files.select("_file", before.alias("_before")), F.col("file") == F.col("_file"))
    return placed.select("doc_id", (F.col("_before") + within - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def token_report(spark: SparkSession, warehouse: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the ``documents`` table, write its token files, and return what
    they hold for each document."""
    folder = fresh_dir(spark, "tokens")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_table(spark, warehouse, "documents"), path, folder)
    return token_positions(spark, folder)
