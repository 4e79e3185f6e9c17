"""Near-duplicate groups by SimHash.

A document's fingerprint has bit i set if more than half of its shingles'
64-bit hashes have it set, so similar texts get fingerprints that differ in
few bits. Fingerprints at most ``max_bits`` apart are linked, and linked
documents form groups.

Links are found exactly. If two fingerprints differ in at most b bits, one of
b + 1 blocks of bits is equal in both, so fingerprints are dealt to shards by
the value of each block. A shard is searched through a vantage point: its
members are ordered by Hamming distance to one of them, and by the triangle
inequality only members whose distances differ by at most b can be linked.
Equal fingerprints are merged before any of this, and a shard reports links
to one member of each of its groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.llm.components import connected_components
from nbflow.plans.common import fresh_dir, materialize
from nbflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Shingles whose bits are counted at once.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: A-Z lower-cased, words split at ASCII white space.

    A text shorter than a shingle is one shingle; without words it is 0."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.append(gaps, len(joined))[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(ends), _CHUNK):
        pairs = zip(starts[at : at + _CHUNK].tolist(), ends[at : at + _CHUNK].tolist())
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in pairs])
        set_bits += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(ends)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i]; ``root`` maps a member to its group's
    first member."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up


def shard_links(
    shard: np.ndarray, prints: np.ndarray, members: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each shard, as (member, first member of its group)."""
    order = np.argsort(shard, kind="stable")
    shard, prints, members = shard[order], prints[order], members[order]
    first = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
    vantage = np.repeat(prints[first], np.diff(np.append(first, len(shard))))
    distance = np.bitwise_count(prints ^ vantage).astype(np.int16)
    order = np.lexsort((distance, shard))
    shard, prints, members, distance = shard[order], prints[order], members[order], distance[order]
    root = np.arange(len(shard))
    near, step = root, 1
    while len(near):
        near = near[near + step < len(shard)]
        other = near + step
        # Sorted by distance: once it differs by too much, it does for all later ones.
        open_ = (shard[near] == shard[other]) & (distance[other] - distance[near] <= max_bits)
        near, other = near[open_], other[open_]
        hit = np.bitwise_count(prints[near] ^ prints[other]) <= max_bits
        root = _merge(root, near[hit], other[hit])
        step += 1
    linked = root != np.arange(len(root))
    return members[linked], members[root[linked]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits``
    apart. ``prints`` has distinct ``fingerprint`` values and a ``member``."""
    edges = np.linspace(0, 64, max_bits + 2).astype(int).tolist()
    value = F.col("fingerprint")
    blocks = [
        F.struct(
            F.lit(k).alias("block"),
            F.shiftrightunsigned(value, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("value"),
        )
        for k, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    dealt = (
        prints.select("member", "fingerprint", F.explode(F.array(*blocks)).alias("s"))
        .select("member", "fingerprint", (F.col("s.value") * 64 + F.col("s.block")).alias("shard"))
        .repartition("shard")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema)
        if table.num_rows:
            shard, fps, members = (table[c].to_numpy() for c in ("shard", "fingerprint", "member"))
            a, b = shard_links(shard, fps.view(np.uint64), members, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    schema = pa.schema([("member", pa.int64()), ("fingerprint", pa.int64()), ("shard", pa.int64())])
    return dealt.mapInArrow(run, "a long, b long")


def duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, work: str | None = None
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: every document with its group,
    named by the smallest ``doc_id`` in it.

    ``doc_id`` is an integer. Texts without words share the fingerprint 0 and
    are linked like any other; rows with a NULL ``doc_id`` are left out."""
    work = work or fresh_dir(documents.sparkSession, "simhash")
    known = documents.where(F.col("doc_id").isNotNull())
    prints = materialize(fingerprints(known, shingle_words), f"{work}/fingerprints")
    distinct = materialize(
        prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("member")), f"{work}/distinct"
    )
    groups = connected_components(near_links(distinct, max_bits), f"{work}/components")
    of_print = distinct.join(groups, F.col("member") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "member").alias("component_id")
    )
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, work: str | None = None) -> DataFrame:
    """``documents`` with one document of each group, that of the smallest
    ``doc_id``; repeated rows of that document stay."""
    groups = duplicate_groups(documents, work=work)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_dropped"))
    return documents.join(dropped.distinct(), F.col("doc_id") == F.col("_dropped"), "left_anti")


def near_duplicate_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and group of every document."""
    groups = duplicate_groups(read_table(spark, warehouse, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
