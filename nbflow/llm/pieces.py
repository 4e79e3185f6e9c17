"""Sampled SentencePiece segmentations, and decoding.

A text can be cut into pieces of a vocabulary in many ways. Training on
several of them makes a model robust, so this encoder draws ``samples``
distinct segmentations of each text with Gumbel top-k sampling, which picks
without replacement and with known inclusion probabilities.

The search is a best-first (A*) search under perturbed bounds. All
segmentations of a text form one region, whose bound is a Gumbel draw. Taking
the region with the highest bound yields its best segmentation, a random walk
through the lattice; the rest of the region splits by the first word that is
cut differently, and each part draws its own bound below the old one. Lattices
belong to words, since no piece spans a space before a word, and the walks of
all texts of a block advance together.

Draws depend on the row's key, the sample and the place alone, so a text gets
the same segmentations wherever and however often it is encoded.

The vocabulary file ranks its pieces. As a piece of rank r is about 1 / r as
frequent as the first, that is its weight, raised to ``alpha``.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
ALPHA = 0.5

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*")
# Lattices a worker remembers, and words that it walks through together.
_REMEMBERED = 250_000
_BLOCK_WORDS = 200_000
# Draws before a word's remaining segmentations are listed, and how many may be.
_ATTEMPTS = 20
_LISTED_PATHS = 10_000
# Codes from here up stand for characters without a piece, written as bytes.
_CHARACTER = 1 << 24
# Hashes of pieces are looked up by their first bits.
_INDEX_BITS = 18
_INDEX_SHIFT = np.uint64(64 - _INDEX_BITS)


def _mixed(seed: np.ndarray, *counters: np.ndarray | int) -> np.ndarray:
    """Seeds that depend on the given ones and the counters."""
    for c in counters:
        seed = (seed + np.asarray(c).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        seed ^= seed >> np.uint64(32)
    return seed


def _uniform(seed: np.ndarray, *counters: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seed and the counters only."""
    h = _mixed(seed, *counters) * np.uint64(0xD6E8FEB86659FD93)
    return ((h >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


class Vocabulary:
    """Pieces of a SentencePiece model: weights for encoding, bytes for decoding."""

    def __init__(self, path: str, alpha: float = ALPHA) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.content: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        pieces: dict[str, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                self.content.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.content.append(b"")
            else:
                pieces[piece] = i
                self.content.append(piece.replace(_SPACE, " ").encode())
        # Hashes of all beginnings of pieces, sorted; -1 where no piece ends.
        self.longest = max(map(len, pieces))
        beginnings = list({p[:n] for p in pieces for n in range(1, len(p) + 1)})
        hashes = np.array([self._hash(p) for p in beginnings], np.uint64)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        # Where the hashes with each possible first bits begin.
        self.begins = np.searchsorted(self.hashes, np.arange(1 << _INDEX_BITS, dtype=np.uint64) << _INDEX_SHIFT)
        self.piece_at = np.array([pieces.get(p, -1) for p in beginnings] + [-1], np.int32)
        self.piece_at = self.piece_at[np.append(order, len(order))]
        ranks = np.array([1 - model.get_score(i) for i in range(model.get_piece_size())])
        self.log_weight = -alpha * np.log(np.clip(ranks, 1, len(ranks)))
        self.log_rare = float(self.log_weight[list(pieces.values())].min())

    def _hash(self, text: str) -> np.uint64:
        h = np.zeros(1, np.uint64)
        for c in text:
            h = self.extend(h, np.array([ord(c)], np.uint32))
        return h[0]

    @staticmethod
    def extend(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Hashes of texts that are one character longer."""
        h = (hashes + characters + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Where the hashes lie among those of all beginnings, or would lie."""
        place = self.begins[hashes >> _INDEX_SHIFT]
        later = np.flatnonzero(self.hashes[place] < hashes)
        while len(later):
            place[later] += 1
            later = later[self.hashes[place[later]] < hashes[later]]
        return place

    def edges(self, characters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in a row of words: start, length, code and log weight,
        sorted by start and length. ``left`` counts the characters from each
        place to the end of its word."""
        at, hashes, found = np.arange(len(characters)), np.zeros(len(characters), np.uint64), []
        for size in range(1, self.longest + 1):
            inside = left[at] >= size
            at = at[inside]
            if not len(at):
                break
            hashes = self.extend(hashes[inside], characters[at + size - 1])
            place = self.find(hashes)
            known = self.hashes[place] == hashes
            piece = np.where(known, self.piece_at[place], -1)
            hit = piece >= 0
            found.append((at[hit], np.full(hit.sum(), size), piece[hit], self.log_weight[piece[hit]]))
            if size == 1 and not hit.all():
                alone = at[~hit]
                code = (characters[alone] + _CHARACTER).astype(np.int32)
                found.append((alone, np.ones(len(alone), int), code, np.full(len(alone), self.log_rare)))
            at, hashes = at[known], hashes[known]
        start, length, code, weight = map(np.concatenate, zip(*found))
        order = np.argsort(start, kind="stable")
        return start[order], length[order], code[order], weight[order]

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; the space put before the text is dropped."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace")[1:]


class Lattices:
    """Word lattices as one table of edges, sorted by node, likely ones first."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.nodes = 0
        self.first_node = np.empty(0, np.int64)
        self.paths = np.empty(0)
        self.first_edge = np.zeros(1, np.int64)
        # Probability up to here, code, following node (-1: end), log probability.
        kinds = (np.float32, np.int32, np.int32, np.float32)
        self.edges = [np.empty(0, kind) for kind in kinds]

    def add(self, words: list[str]) -> None:
        """Build the lattices of new words."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        left = np.repeat(ends, sizes) - np.arange(len(characters))
        start, length, code, weight = self.vocabulary.edges(characters, left)
        # From the last character of all words to the first: the log mass of all
        # ways to the end of the word, and their number.
        goal = np.where(length == left[start], len(characters), start + length)
        mass, ways = np.zeros(len(characters) + 1), np.ones(len(characters) + 1)
        # Small integers sort fast.
        level = left[start].astype(np.min_scalar_type(int(left.max(initial=0))))
        order = np.argsort(level, kind="stable")
        cuts = np.concatenate(([0], np.cumsum(np.bincount(level)[1:])))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            edges = order[a:b]
            node, through = start[edges], weight[edges] + mass[goal[edges]]
            first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            top = np.maximum.reduceat(through, first)
            through = np.exp(through - np.repeat(top, np.diff(np.append(first, len(edges)))))
            mass[node[first]] = np.log(np.add.reduceat(through, first)) + top
            ways[node[first]] = np.minimum(np.add.reduceat(ways[goal[edges]], first), 1e18)
        log_share = weight + mass[goal] - mass[start]
        order = np.argsort(start + 0.99 * (1 - np.exp(log_share)))
        code, goal, log_share = code[order], goal[order], log_share[order]
        total = np.cumsum(np.exp(log_share))
        last = np.flatnonzero(np.append(start[1:] != start[:-1], True)[: len(start)])
        upto = (total - np.concatenate(([0.0], total[last][:-1]))[start]).astype(np.float32)
        upto[last] = 2.0
        following = np.where(goal == len(characters), -1, self.nodes + goal)
        new = (upto, code, following.astype(np.int32), log_share.astype(np.float32))
        self.first_edge = np.concatenate((self.first_edge, self.first_edge[-1] + last + 1))
        self.edges = [np.concatenate(x) for x in zip(self.edges, new)]
        self.index.update(zip(words, range(len(self.paths), len(self.paths) + len(words))))
        self.first_node = np.concatenate((self.first_node, self.nodes + ends - sizes))
        self.paths = np.concatenate((self.paths, ways[ends - sizes]))
        self.nodes += len(characters)

    def look_up(self, words: list[str]) -> np.ndarray:
        if len(self.index) > _REMEMBERED:
            self.clear()
        found = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(found < 0).tolist()
        if new:
            self.add(list(dict.fromkeys(words[i] for i in new)))
            found[new] = [self.index[words[i]] for i in new]
        return found

    def walk(self, words: np.ndarray, seed: np.ndarray, *counters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A random segmentation of each word: codes, codes per word, and log
        probability per word."""
        upto, code, following, share = self.edges
        active, node = np.arange(len(words)), self.first_node[words]
        own = _mixed(seed, *counters)
        counts, log_p = np.zeros(len(words), np.int64), np.zeros(len(words))
        steps = []
        while len(active):
            edge, draw = self.first_edge[node], _uniform(own[active], len(steps))
            later = np.flatnonzero(upto[edge] <= draw)
            while len(later):
                edge[later] += 1
                later = later[upto[edge[later]] <= draw[later]]
            steps.append((active, code[edge]))
            counts[active] += 1
            log_p[active] += share[edge]
            node = following[edge]
            active, node = active[node >= 0], node[node >= 0]
        codes, at = np.empty(counts.sum(), np.int32), np.cumsum(counts) - counts
        for k, (which, chosen) in enumerate(steps):
            codes[at[which] + k] = chosen
        return codes, counts, log_p

    def others(
        self, words: np.ndarray, taken: list[dict[bytes, float]], seeds: np.ndarray, number: int, places: np.ndarray
    ) -> list[tuple[np.ndarray, int, float]]:
        """For each word a random segmentation that is not among those taken
        from it: codes, their number, and log probability."""
        found: list = [None] * len(words)
        open_, attempt = np.arange(len(words)), 0
        while len(open_):
            codes, counts, log_p = self.walk(words[open_], seeds[open_], number, places[open_], (1 << 42) + attempt)
            ends = np.cumsum(counts).tolist()
            for i, end, n, p in zip(open_.tolist(), ends, counts.tolist(), log_p.tolist()):
                if codes[end - n : end].tobytes() not in taken[i]:
                    found[i] = (codes[end - n : end], n, p)
            open_, attempt = open_[[found[i] is None for i in open_.tolist()]], attempt + 1
            if attempt == _ATTEMPTS:
                few = self.paths[words[open_]] <= _LISTED_PATHS
                for i in open_[few].tolist():
                    found[i] = self._listed(int(words[i]), taken[i], seeds[i : i + 1], number, places[i : i + 1])
                open_ = open_[~few]
        return found

    def _listed(
        self, word: int, taken: dict[bytes, float], seed: np.ndarray, *counters
    ) -> tuple[np.ndarray, int, float]:
        """As ``others``, for a word whose remaining segmentations are rare: lists
        all of them and draws from the rest."""
        _, code, following, share = self.edges
        listed, open_ = [], [(int(self.first_node[word]), (), 0.0)]
        while open_:
            node, codes, log_p = open_.pop()
            if node < 0:
                listed.append((np.array(codes, np.int32), log_p))
                continue
            for edge in range(*self.first_edge[node : node + 2].tolist()):
                open_.append((int(following[edge]), (*codes, code[edge]), log_p + float(share[edge])))
        rest = [(c, p) for c, p in listed if c.tobytes() not in taken]
        mass = np.cumsum(np.exp(np.array([p for _, p in rest]) - max(p for _, p in rest)))
        chosen = int(np.searchsorted(mass, mass[-1] * _uniform(seed, *counters, 1 << 43)[0]))
        codes, log_p = rest[min(chosen, len(rest) - 1)]
        return codes, len(codes), log_p


def _log_rest(log_p: np.ndarray) -> np.ndarray:
    """log(1 - exp(log_p))"""
    with np.errstate(divide="ignore"):
        return np.log(np.maximum(-np.expm1(np.minimum(log_p, 0.0)), 0.0))


class _Text:
    """Search state of one text."""

    def __init__(self, seed: np.uint64, words: np.ndarray, paths: np.ndarray) -> None:
        self.seed, self.words, self.paths = seed, words, paths
        bound = -np.log(-np.log(_uniform(np.array([seed]), 1 << 40))[0])
        # Open regions: minus bound, order, sample and word they branch from,
        # log mass before that word, segmentations of the word already taken.
        self.regions = [(-bound, 0, -1, 0, 0.0, {})]
        self.samples: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.bounds: list[float] = []

    def take(self, codes: np.ndarray, counts: np.ndarray, log_p: np.ndarray, keep: int) -> None:
        """Emit the best segmentation of the best region, given the words from
        where it branches, and split what remains."""
        minus_bound, _, source, at, before, taken = heapq.heappop(self.regions)
        if source >= 0:
            old_codes, old_counts, old_log_p = self.samples[source]
            codes = np.concatenate((old_codes[: old_counts[:at].sum()], codes))
            counts, log_p = np.concatenate((old_counts[:at], counts)), np.concatenate((old_log_p[:at], log_p))
        number = len(self.samples)
        self.samples.append((codes, counts, log_p))
        self.bounds.append(-minus_bound)
        if not len(self.words):
            return
        own = log_p[at:]
        rest = _log_rest(own)
        rest[self.paths[at:] <= 1] = -np.inf
        start = int(counts[:at].sum())
        taken = taken | {codes[start : start + counts[at]].tobytes(): own[0]}
        rest[0] = _log_rest(np.log(sum(np.exp(p) for p in taken.values()))) if len(taken) < self.paths[at] else -np.inf
        prefix = before + np.cumsum(own) - own
        noise = np.log(-np.log(_uniform(np.full(len(own), self.seed), (1 << 41) + number, np.arange(len(own)))))
        bounds = -np.logaddexp(minus_bound, noise - prefix - rest)
        best = np.argsort(-bounds, kind="stable")[:keep]
        for j in best[bounds[best] > -np.inf].tolist():
            first = int(counts[: at + j].sum())
            used = taken if j == 0 else {codes[first : first + counts[at + j]].tobytes(): own[j]}
            heapq.heappush(self.regions, (-bounds[j], number * len(self.words) + j + 1, number, at + j, prefix[j], used))


def sample_segmentations(
    lattices: Lattices, texts: list[str], seeds: np.ndarray, samples: int
) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``samples`` distinct segmentations, as codes, log
    probability and log probability of being among the samples."""
    words = [_WORD.findall(_SPACE + t.replace(" ", _SPACE)) for t in texts]
    index = lattices.look_up([w for own in words for w in own])
    at = np.cumsum([0, *map(len, words)])
    states = [_Text(s, index[a:b], lattices.paths[index[a:b]]) for s, a, b in zip(seeds, at, at[1:])]
    for number in range(samples):
        open_ = [s for s in states if s.regions]
        if not open_:
            break
        starts = [s.regions[0][3] for s in open_]
        sizes = np.array([len(s.words) - a for s, a in zip(open_, starts)])
        ids = np.concatenate([s.words[a:] for s, a in zip(open_, starts)])
        seed = np.repeat(np.array([s.seed for s in open_], np.uint64), sizes)
        begin = np.cumsum(sizes) - sizes
        place = np.arange(len(ids)) - np.repeat(begin - np.array(starts), sizes)
        codes, counts, log_p = lattices.walk(ids, seed, number, place)
        ends = np.cumsum(counts)
        # A region excludes what was taken from its first word, which is drawn again.
        again = [
            (i, a)
            for i, (state, a) in enumerate(zip(open_, begin.tolist()))
            if state.regions[0][5] and codes[ends[a] - counts[a] : ends[a]].tobytes() in state.regions[0][5]
        ]
        at = np.array([a for _, a in again], np.int64)
        drawn = lattices.others(ids[at], [open_[i].regions[0][5] for i, _ in again], seed[at], number, place[at])
        redrawn = dict(zip((i for i, _ in again), drawn))
        for i, (state, a, n) in enumerate(zip(open_, begin.tolist(), sizes.tolist())):
            low, high = (ends[a] - counts[a], ends[a + n - 1]) if n else (0, 0)
            own, own_counts, own_log_p = codes[low:high], counts[a : a + n].copy(), log_p[a : a + n].copy()
            if i in redrawn:
                other, m, p = redrawn[i]
                own = np.concatenate((other, own[own_counts[0] :]))
                own_counts[0], own_log_p[0] = m, p
            state.take(own, own_counts, own_log_p, samples - number)
    out = []
    for state in states:
        threshold = -state.regions[0][0] if state.regions else -np.inf
        found = []
        for codes, _, log_p in state.samples:
            total = float(log_p.sum())
            rate = total - threshold  # log of the expected number of draws above the threshold
            found.append((codes, total, float(np.log(-np.expm1(-np.exp(rate)))) if -30 < rate < 30 else min(rate, 0.0)))
        out.append(found)
    return out


def _ids(codes: np.ndarray, byte_ids: np.ndarray) -> np.ndarray:
    """Codes with characters that have no piece written as bytes."""
    if codes.max(initial=0) < _CHARACTER:
        return codes
    parts, done = [], 0
    for i in np.flatnonzero(codes >= _CHARACTER).tolist():
        parts += [codes[done:i], byte_ids[list(chr(codes[i] - _CHARACTER).encode("utf-8", "replace"))]]
        done = i + 1
    return np.concatenate([*parts, codes[done:]])


_LATTICES: dict[tuple, Lattices] = {}


def encode_samples(
    documents: DataFrame, model_path: str, samples: int = SAMPLES, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Up to ``samples`` distinct segmentations of each text.

    Returns ``doc_id, sample`` (from 1, best bound first), ``ids, log_prob,
    log_inclusion`` and ``restored``, whether decoding the ids gives the text
    back; it is False only if the text holds the space mark U+2581 itself.
    NULL counts as empty, which has one segmentation, into a lone space. Rows
    that share a ``doc_id`` share the random numbers."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (model_path, alpha) not in _LATTICES:
            _LATTICES[model_path, alpha] = Lattices(Vocabulary(model_path, alpha))
        lattices = _LATTICES[model_path, alpha]
        vocabulary = lattices.vocabulary
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            seeds = batch.column(2).to_numpy().view(np.uint64)
            # About six characters a word.
            block = np.cumsum([len(t) // 6 for t in texts]) // _BLOCK_WORDS
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                rows, lists = [], []
                for i, found in enumerate(sample_segmentations(lattices, texts[a:b], seeds[a:b], samples), a):
                    for number, (codes, log_p, inclusion) in enumerate(found, 1):
                        lists.append(_ids(codes, vocabulary.byte_ids))
                        rows.append((i, number, log_p, inclusion, vocabulary.decode(lists[-1].tolist()) == texts[i]))
                if rows:
                    at, number, log_p, inclusion, restored = zip(*rows)
                    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists), pa.int32()))
                    columns = [batch.column(0).take(pa.array(at)), pa.array(number, pa.int32()), ids]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array(log_p), pa.array(inclusion), pa.array(restored)],
                        names=["doc_id", "sample", "ids", "log_prob", "log_inclusion", "restored"],
                    )

    schema = f"doc_id {kind}, sample int, ids array<int>, log_prob double, log_inclusion double, restored boolean"
    return documents.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed))).mapInArrow(run, schema)


def decode_samples(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` by the ``text`` they stand for; NULL gives an empty text."""
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model_path)
        for batch in batches:
            texts = pa.array([vocabulary.decode(x or []) for x in batch.column(at).to_pylist()], pa.string())
            names = ["text" if n == "ids" else n for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], names=names)

    fields = [f"`{'text' if n == 'ids' else n}` {'string' if n == 'ids' else t}" for n, t in encoded.dtypes]
    return encoded.mapInArrow(run, ", ".join(fields))


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def segmentation_report(spark: SparkSession, warehouse: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sampled segmentations of every text of the ``documents`` table."""
    return encode_samples(read_table(spark, warehouse, "documents"), model_path(tokenizer_dir))
