"""Number of SentencePiece tokens of each document, without its ids.

A text can be cut between two characters that no piece of the model holds
side by side: no token spans the cut, so the parts, called pre-tokens here,
are encoded independently. Pre-tokens repeat all over a corpus. Each distinct
one is encoded once, and the sizes are joined to the pre-token frequencies of
the documents and summed.

The join has two forms. The most frequent pre-tokens, a table of bounded size,
go to every task, which settles nearly all of a text on the spot and spreads
words that stand in every document. Only the others are shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.llm.slices import text_slices
from nbflow.plans.common import fresh_dir, materialize
from nbflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# Frequent pre-tokens that every task holds, and their length at most.
FREQUENT = 100_000
FREQUENT_CHARACTERS = 32

_SLICE_BYTES = 4 << 20
# Distinct pre-tokens that a task counts before it hands them on.
_COUNTED = 400_000


class PreTokenizer:
    """Cuts texts into pre-tokens and counts the tokens of each.

    For BPE models that spell unknown characters in bytes; others may join
    several unknown characters to one token, across a cut."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.normalizer = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.normalizer.serialized_model_proto())
        if not model.trainer_spec.byte_fallback:
            raise ValueError(f"{path} has no pieces for single bytes")
        # Pre-tokens are normalised already: this copy takes them as they are.
        model.normalizer_spec.Clear()
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.encoder = SentencePieceProcessor(model_proto=model.SerializeToString())

        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        texts = [p.piece for p in model.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        characters = sorted(set("".join(texts)))
        number = {c: i for i, c in enumerate(characters, 1)}
        self.numbers = np.zeros(0x110000, np.uint16)  # 0: in no piece
        self.numbers[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.joined = np.zeros((len(characters) + 1, len(characters) + 1), bool)
        for text in texts:
            for a, b in zip(text, text[1:]):
                self.joined[number[a], number[b]] = True

    def split(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Pre-tokens of all texts in order, and how many each text has."""
        texts = self.normalizer.normalize(texts)
        whole = "".join(texts)
        if not whole:
            return [], np.zeros(len(texts), np.int64)
        numbers = self.numbers[np.frombuffer(whole.encode("utf-32-le"), np.uint32)]
        starts = np.ones(len(numbers) + 1, bool)
        starts[1:-1] = ~self.joined[numbers[:-1], numbers[1:]]
        ends = np.cumsum([len(t) for t in texts])
        starts[ends] = True
        cuts = np.flatnonzero(starts)
        places = cuts.tolist()
        before = np.searchsorted(cuts, np.concatenate(([0], ends)))
        return [whole[a:b] for a, b in zip(places, places[1:])], np.diff(before)

    def sizes(self, pre_tokens: list[str]) -> list[int]:
        """Number of tokens of each pre-token."""
        return list(map(len, self.encoder.encode(pre_tokens, num_threads=1)))


_PRE_TOKENIZERS: dict[str, PreTokenizer] = {}


def _pre_tokenizer(path: str) -> PreTokenizer:
    if path not in _PRE_TOKENIZERS:
        _PRE_TOKENIZERS[path] = PreTokenizer(path)
    return _PRE_TOKENIZERS[path]


def pre_token_sizes(documents: DataFrame, model_path: str) -> DataFrame:
    """``(piece, n, size)``: every distinct pre-token of the texts with its
    occurrences and its number of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["piece", "n"]
            )

        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                found.update(_pre_tokenizer(model_path).split([t or "" for t in part.column("text").to_pylist()])[0])
                if len(found) > _COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = _pre_tokenizer(model_path).sizes(batch.column("piece").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int32())], names=["piece", "n", "size"])

    counts = documents.select("text").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return counts.mapInArrow(measure, "piece string, n long, size int")


def frequent_sizes(sizes: DataFrame, most: int = FREQUENT) -> dict[str, int]:
    """Sizes of the ``most`` most frequent pre-tokens, long ones left out."""
    short = sizes.where(F.length("piece") <= FREQUENT_CHARACTERS)
    top = short.orderBy(F.desc("n"), "piece").select("piece", "size").limit(most).toArrow()
    return dict(zip(top.column("piece").to_pylist(), top.column("size").to_pylist()))


def count_tokens(
    documents: DataFrame, model_path: str, frequent: int = FREQUENT, work: str | None = None
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)``: UTF-8 length and number of tokens of
    each text, as the model's own library encodes it without begin and end.

    Every row of ``documents`` is counted by itself, whether or not its
    ``doc_id`` is NULL or repeated. A NULL or empty text has 0 bytes and 0
    tokens. Other columns are not read."""
    spark = documents.sparkSession
    work = work or fresh_dir(spark, "token_counts")
    sizes = materialize(pre_token_sizes(documents, model_path), f"{work}/pre_tokens")
    known = spark.sparkContext.broadcast(frequent_sizes(sizes, frequent))
    kind = documents.schema["doc_id"].dataType.simpleString()
    rare = pa.struct([("piece", pa.string()), ("tf", pa.int32())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = known.value.get
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                pieces, counts = _pre_tokenizer(model_path).split(texts)
                found = np.fromiter(map(look_up, pieces, repeat(0)), np.int64, len(pieces))
                sums = np.concatenate(([0], np.cumsum(found)))[np.concatenate(([0], np.cumsum(counts)))]
                # What is left: the frequencies of each document's rarer pre-tokens.
                left = np.flatnonzero(found == 0)
                owners = np.searchsorted(np.cumsum(counts), left, side="right")
                rest = Counter(zip(owners.tolist(), map(pieces.__getitem__, left.tolist())))
                ends = np.cumsum(np.bincount([d for d, _ in rest], minlength=len(texts)))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)), pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array([p for _, p in rest], pa.string()), pa.array(rest.values(), pa.int32())],
                        fields=list(rare),
                    ),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(t.encode()) for t in texts], pa.int64()),
                        pa.array(np.diff(sums), pa.int64()),
                        lists,
                    ],
                    names=["doc_id", "n_bytes", "n_tokens", "rare"],
                )

    schema = f"doc_id {kind}, n_bytes long, n_tokens long, rare array<struct<piece string, tf int>>"
    counted = documents.select("doc_id", "text").mapInArrow(add_up, schema)
    # The row number is stored with the row, so it stays the same in both uses.
    stored = materialize(counted.withColumn("row", F.monotonically_increasing_id()), f"{work}/documents")
    others = stored.select("row", F.inline("rare")).join(sizes.select("piece", "size"), "piece")
    added = others.select(
        "row",
        F.lit(None).cast(kind).alias("doc_id"),
        F.lit(None).cast("long").alias("n_bytes"),
        (F.col("tf") * F.col("size")).cast("long").alias("n_tokens"),
    )
    rows = stored.select("row", "doc_id", "n_bytes", "n_tokens").unionByName(added)
    return (
        rows.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        .drop("row")
    )


def token_count_report(spark: SparkSession, warehouse: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every text of the ``documents`` table, and whether they are
    more than a context window holds."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counts = count_tokens(read_table(spark, warehouse, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
