"""Sampled SentencePiece segmentations, without replacement, and their decoding.

All segmentations of a text form a lattice whose paths have probabilities. Each
gets its log-probability plus Gumbel noise, and the k largest are k distinct
samples. A-star search finds them from the start of the lattice. The noisy value
of an open part is drawn as the maximum over all paths through it, so the best
one always leads to the next sample: its path is drawn by the lattice's
probabilities, and every turn not taken becomes an open part whose value is drawn
below that of the path. All texts of a slice take their next sample together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import exp, log
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from menucast.llm.common import slices, texts

SPACE = 0x2581
END = 0x110001
LITERAL_SPACE = 0x110002
SAMPLES = 2
#: Characters of text whose lattices are built at once.
SLICE_CHARS = 100_000
#: Places of a lattice that are summed at once, so that they stay in the processor's cache.
BLOCK = 2048
#: Turns not taken are left out where a path's start has less than this log-probability. By then all
#: but a share of exp(-40) of the other paths have left it, so none of the k best is among the rest.
NEGLIGIBLE = -40.0
FALLBACK = 1e-5

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Uniform numbers in [0, 1) from counters."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


class Pieces:
    """The pieces of a SentencePiece model with a probability each, in a prefix tree.

    Models of merges state ranks in place of probabilities; a piece of rank r then
    weighs 1 / (r + 2), as word frequencies fall. The tree lies in flat arrays: the
    prefix at slot s goes on with a character of kind c at slot ``base[s] + c``, if
    that slot's ``parent`` is s.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        ranked = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        normal = {p.piece: (i, 1 / (2 - max(p.score, -len(proto.pieces))) if ranked else exp(p.score)) for i, p in enumerate(proto.pieces)
                  if p.type == kind.NORMAL and "▁" not in p.piece[1:]}
        total = sum(w for _, w in normal.values())
        self.bytes = np.zeros(256, np.int32)
        self.text: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            if p.type == kind.BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                self.text.append(bytes([int(p.piece[3:5], 16)]))
            else:
                self.text.append(p.piece.replace("▁", " ").encode() if p.type == kind.NORMAL else b"")

        follow: list[dict[str, int]] = [{}]  # of each prefix: the longer ones by their last character
        whole = {}
        for piece, (i, weight) in normal.items():
            prefix = 0
            for c in piece:
                if c not in follow[prefix]:
                    follow[prefix][c] = len(follow)
                    follow.append({})
                prefix = follow[prefix][c]
            whole[prefix] = i, weight / total
        self.longest = max(map(len, normal), default=1)
        kinds = {c: k for k, c in enumerate(sorted(set("".join(normal))), 1)}
        self.kind = np.zeros(LITERAL_SPACE + 1, np.int64)
        self.kind[[ord(c) for c in kinds]] = list(kinds.values())
        self._place(follow, kinds)
        self.ids, self.weights = np.full(len(self.base), -1, np.int32), np.zeros(len(self.base))
        at = self.slot[list(whole)]
        self.ids[at], self.weights[at] = [i for i, _ in whole.values()], [w for _, w in whole.values()]

    def _place(self, follow: list[dict[str, int]], kinds: dict[str, int]) -> None:
        """Give each prefix a slot: those with most followers first, at random places where all of them fit."""
        chance, room = Random(0), 4 * len(follow)
        taken = bytearray(room + len(kinds) + 1)
        self.slot = np.zeros(len(follow), np.int64)
        self.base, self.parent = np.zeros(len(taken), np.int64), np.full(len(taken), -1, np.int64)
        self.longer = np.zeros(len(taken), bool)
        bases = {}
        for prefix in sorted(range(len(follow)), key=lambda p: -len(follow[p])):
            if not follow[prefix]:
                break
            steps = [kinds[c] for c in follow[prefix]]
            base = chance.randrange(room)
            while any(taken[base + k] for k in steps):
                base = chance.randrange(room)
            for k in steps:
                taken[base + k] = 1
            bases[prefix] = base
            self.slot[list(follow[prefix].values())] = [base + k for k in steps]
        inner = self.slot[list(bases)]
        self.base[inner], self.longer[inner] = list(bases.values()), True
        for prefix in bases:
            self.parent[self.slot[list(follow[prefix].values())]] = self.slot[prefix]

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation, without the space put before it."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode(errors="replace")


@lru_cache(1)
def load_pieces(model: bytes) -> Pieces:
    """The model's pieces, kept for the next tasks of this process."""
    return Pieces(model)


class Lattice:
    """Pieces that may follow at each place of some words, with their probabilities given what comes before.

    No piece spans a space, so a text's lattice is a row of its words' lattices. A
    place is known by how many characters are left of its word; places with equally
    many left lie side by side, longer words first. An edge is a place and a piece's
    length: ``place * width + length - 1``. Lengths at which there is no piece have no share.
    """

    def __init__(self, pieces: Pieces, words: pa.Array):
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("\0 ", words.type))[0].as_py()
        codes = np.frombuffer(f" {joined}\0".encode("utf-32-le"), "<i4").copy()
        self.size = pc.utf8_length(words).to_numpy().astype(np.int64) + 1
        ends = np.cumsum(self.size + 1) - 1
        codes[codes == SPACE] = LITERAL_SPACE
        codes[ends - self.size], codes[ends] = SPACE, END
        order = np.argsort(-self.size, kind="stable")
        self.rank = np.empty(len(words), np.int64)
        self.rank[order] = np.arange(len(words))
        many = np.cumsum(np.bincount(self.size, minlength=1)[::-1])[::-1].copy()  # words with this many characters at least
        many[0] = len(words)
        self.row = np.cumsum(many) - many
        self.bits = max(1, (pieces.longest - 1).bit_length())
        self.width = 1 << self.bits

        left = np.repeat(np.arange(len(many)), many)
        at = ends[order][np.arange(len(left)) - self.row[left]] - left
        char = codes[at]  # a character that is no piece is written as its bytes
        self.piece = np.zeros((self.width, len(at)), np.int32)
        self.share = np.zeros((self.width, len(at)))
        self.piece[0] = -1 - np.where(char == SPACE, 32, np.where(char == LITERAL_SPACE, SPACE, char))
        self.share[0] = FALLBACK
        kinds, slot, place = pieces.kind[codes], np.zeros(len(at), np.int64), np.arange(len(at))
        for n in range(pieces.longest):
            onward = pieces.base[slot] + kinds[at]
            on = np.flatnonzero(pieces.parent[onward] == slot)
            slot, at, place = onward[on], at[on], place[on]
            piece = pieces.ids[slot]
            good = np.flatnonzero(piece >= 0)
            self.piece[n, place[good]], self.share[n, place[good]] = piece[good], pieces.weights[slot[good]]
            on = np.flatnonzero(pieces.longer[slot])
            slot, at, place = slot[on], at[on] + 1, place[on]
        self._condition(many)

    def _condition(self, many: np.ndarray) -> None:
        """Turn weights into probabilities by the mass of all ways to go on, summed from the words' ends."""
        mass = np.ones(self.share.shape[1])
        self.upto = np.full((len(mass), self.width), 2, np.float32)
        for left in range(1, len(many)):
            reach = min(left, self.width)
            rows = self.row[left - reach:left][::-1, None]
            for begin in range(0, int(many[left]), BLOCK):
                end = min(begin + BLOCK, int(many[left]))
                here = slice(self.row[left] + begin, self.row[left] + end)
                onward = rows + np.arange(begin, end)
                ways = self.share[:reach, here]
                ways *= mass[onward]
                total = ways.sum(axis=0)
                ways /= total
                mass[here] = total
                sums = np.cumsum(ways, axis=0)
                sums[sums >= sums[-1]] = 2
                self.upto[here, :reach] = sums.T
                if left % 32 == 0:  # only ratios of what a piece can reach count; keep long words within range
                    mass[onward] /= total
                    mass[here] = 1
        self.upto = self.upto.reshape(-1)

    def of(self, table: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """What ``piece`` or ``share`` holds for some edges."""
        return table.reshape(-1)[(edges & (self.width - 1)) * table.shape[1] + (edges >> self.bits)]

    def walk(self, rank: np.ndarray, left: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw a path from each place to its word's end: edges and characters left before them, one path after the other, and the paths' lengths."""
        steps, lengths = [], np.zeros(len(rank), np.int64)
        who = np.arange(len(rank))
        while len(who):
            seeds = seeds + _ODD
            chance = _mix(seeds).astype(np.float32)
            place = self.row[left] + rank
            edge = place << self.bits
            for bit in reversed(range(self.bits)):  # bisection: the first edge whose running total exceeds the chance
                edge += (self.upto[edge + ((1 << bit) - 1)] <= chance).astype(np.int64) << bit
            steps.append((who, left, edge))
            lengths[who] += 1
            left = left - (edge & (self.width - 1)) - 1
            go = np.flatnonzero(left)
            who, rank, left, seeds = who[go], rank[go], left[go], seeds[go]
        first, total = np.cumsum(lengths) - lengths, int(lengths.sum())
        before, edges = np.empty(total, np.int64), np.empty(total, np.int64)
        for step, (who, left, edge) in enumerate(steps):
            at = first[who] + step
            before[at], edges[at] = left, edge
        return edges, before, lengths

    def turns(self, taken: np.ndarray, before: np.ndarray, value: np.ndarray, seeds: np.ndarray) -> tuple:
        """The edges not taken at some places of paths: which place, edge, log-mass and noisy value.

        ``before`` is the log-probability of the path up to the place, ``value`` the
        largest noisy value of its edges not taken. The noise is Gumbel noise, moved
        so that the largest value of each place is the given one.
        """
        edges = ((taken & -self.width)[:, None] + np.arange(self.width)).reshape(-1)
        share = self.of(self.share, edges)
        other = np.flatnonzero((edges != np.repeat(taken, self.width)) & (share > 0))
        which, edge = other >> self.bits, edges[other]
        mass = before[which] + np.log(share[other])
        free = mass + _gumbel(seeds[which] + ((edge & (self.width - 1)) + 1).astype(np.uint64) * _ODD)
        largest = np.full(len(taken), -np.inf)
        np.maximum.at(largest, which, free)
        with np.errstate(divide="ignore"):
            lower = value[which] - free + np.log1p(-np.exp(free - largest[which]))
        return which, edge, mass, value[which] - np.maximum(lower, 0) - np.log1p(np.exp(-np.abs(lower)))


def _gumbel(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(np.maximum(_mix(seeds), 1e-300)))


def _largest(values: np.ndarray, n: int) -> np.ndarray:
    return np.argpartition(-values, n - 1)[:n] if len(values) > n else np.arange(len(values))


def sample_slice(pieces: Pieces, keys: list[str], found: list[str], k: int, seed: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text its samples: piece ids, log-probability and log of the inclusion probability."""
    split = pc.split_pattern(pa.array([t or None for t in found], pa.large_string()), " ")
    numbered = split.flatten().dictionary_encode()
    lattice = Lattice(pieces, numbered.dictionary)
    words = np.split(numbered.indices.to_numpy().astype(np.int64), np.cumsum(split.value_lengths().fill_null(0).to_numpy())[:-1])
    own = [xxhash.xxh3_64_intdigest(key.encode(), seed) for key in keys]
    # open parts of each text: noisy value (negated), log-mass, pieces so far, word to go on from and characters left of it
    first = _gumbel(np.array(own, np.uint64))
    agenda = [[(-g, 0.0, 0, np.zeros(0, np.int32), 0, 0)] for g in first.tolist()]
    samples: list[list[tuple]] = [[] for _ in found]
    for turn in range(k):
        now = [i for i, parts in enumerate(agenda) if parts]
        if not now:
            break
        parts = [heappop(agenda[i]) for i in now]
        starts, lefts, seeds = [], [], []
        for i, (*_, word, left) in zip(now, parts):
            starts.append(words[i][word:])
            lefts.append(lattice.size[starts[-1]])
            if left:
                lefts[-1][0] = left
            counter = np.arange(word, len(words[i]), dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
            seeds.append(counter + np.uint64((own[i] + 0x5851F42D4C957F2D * (turn + 1)) % 2**64))
        edges, lefts, lengths = lattice.walk(lattice.rank[np.concatenate(starts)], np.concatenate(lefts), np.concatenate(seeds))
        drawn, logs = lattice.of(lattice.piece, edges), np.log(lattice.of(lattice.share, edges))
        ends = np.r_[0, np.cumsum(lengths)][np.cumsum([0, *map(len, starts)])]
        text = np.repeat(np.arange(len(now)), np.diff(ends))
        mass = np.array([p[1] for p in parts])
        sums = np.r_[0.0, np.cumsum(logs)]
        before = sums[:-1] - sums[ends[:-1]][text] + mass[text]
        # all ways not taken at a place share one noisy value at first, held below the path's; only the largest are told apart
        near = np.flatnonzero((before > NEGLIGIBLE) & (logs < 0))
        noise = np.array([own[i] for i in now], np.uint64)[text[near]] ^ _spread(near - ends[:-1][text[near]], turn)
        mass_left = before[near] + np.log(-np.expm1(logs[near]))
        value = np.array([-p[0] for p in parts])[text[near]]
        value = mass_left - np.log(np.exp(mass_left - value) - np.log(np.maximum(_mix(noise), 1e-300)))
        cuts = np.searchsorted(text[near], np.arange(len(now) + 1))
        top = np.concatenate([_largest(value[i:j], k - turn) + i for i, j in zip(cuts, cuts[1:])])
        near = near[top]
        which, edge, other_mass, other_value = lattice.turns(edges[near], before[near], value[top], noise[top])
        cuts = np.searchsorted(text[near][which], np.arange(len(now) + 1))
        word_of = np.repeat(np.arange(len(lengths)), lengths)
        first_word = np.cumsum([0, *map(len, starts)])
        for n, (i, part) in enumerate(zip(now, parts)):
            ids = np.concatenate([part[3], drawn[ends[n]:ends[n + 1]]])
            samples[i].append((ids, part[1] + float(sums[ends[n + 1]] - sums[ends[n]])))
            for j in (_largest(other_value[cuts[n]:cuts[n + 1]], k - turn) + cuts[n]).tolist():
                token = int(near[which[j]])
                word = part[4] + int(word_of[token] - first_word[n])
                left = int(lefts[token] - edge[j] % lattice.width) - 1
                path = np.append(ids[:len(part[3]) + token - ends[n]], lattice.of(lattice.piece, edge[j]))
                onward = (word, left) if left else (word + 1, 0)
                heappush(agenda[i], (-float(other_value[j]), float(other_mass[j]), turn * k + j, path, *onward))
    return [[(_bytes_for(ids, pieces), log_p, _log_inclusion(log_p, -parts[0][0] if parts else None)) for ids, log_p in rows]
            for rows, parts in zip(samples, agenda)]


def _spread(token: np.ndarray, turn: int) -> np.ndarray:
    return (token.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F) + np.uint64(turn << 40)


def _bytes_for(ids: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Characters that are no piece (-1 - code) become their UTF-8 bytes' pieces."""
    missing = ids < 0
    if not missing.any():
        return ids
    codes = -1 - ids[missing]
    if codes.max() < 0x80:
        ids[missing] = pieces.bytes[codes]
        return ids
    size = np.ones(len(ids), np.int64)
    size[missing] += (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    spread = np.repeat(ids, size)
    spread[spread < 0] = pieces.bytes[np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
    return spread


def _log_inclusion(log_probability: float, limit: float | None) -> float:
    """Log of the probability that a segmentation's noisy value exceeds ``limit``; 0 if all segmentations were taken."""
    if limit is None:
        return 0.0
    x = log_probability - limit
    return x if x < -30 else log(-np.expm1(-exp(min(x, 700))))


def sample_segmentations(docs: DataFrame, model: bytes, k: int = SAMPLES, seed: int = 0, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``k`` distinct segmentations of every whole text, and whether the first one decodes to the text.

    Returns doc_id, samples (ids, log_prob, log_inclusion; best perturbed value
    first) and round_trip. A row's samples depend on its id, text and ``seed`` only,
    not on how rows are dealt out; repeated rows get equal samples. Null and empty
    texts have one empty segmentation, and short texts may have fewer than ``k``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("log_inclusion", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(shared.value)
        for batch in batches:
            lengths = pc.utf8_length(batch.column("text")).fill_null(0).to_pylist()
            for i, j in slices(lengths, SLICE_CHARS):
                ids, found = batch.column("doc_id")[i:j], texts(batch[i:j], "text")
                rows = sample_slice(pieces, [str(x) for x in ids.to_pylist()], found, k, seed)
                same = [pieces.decode(r[0][0].tolist()) == t for r, t in zip(rows, found)]
                flat = [s for r in rows for s in r]
                segments = pa.ListArray.from_arrays(
                    np.cumsum([0, *(len(s[0]) for s in flat)], dtype=np.int32), np.concatenate([np.zeros(0, np.int32), *(s[0] for s in flat)]))
                samples = pa.StructArray.from_arrays(
                    [segments, pa.array([s[1] for s in flat], pa.float64()), pa.array([s[2] for s in flat], pa.float64())],
                    ["ids", "log_prob", "log_inclusion"])
                nested = pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), samples)
                yield pa.RecordBatch.from_arrays([ids, nested.cast(kind), pa.array(same)], ["doc_id", "samples", "round_trip"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(
        run, "doc_id long, samples array<struct<ids:array<int>,log_prob:double,log_inclusion:double>>, round_trip boolean")


def decode_segmentations(rows: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(doc_id, text): the text that each row's list of piece ids stands for.

    Ids that the model lacks and control pieces stand for nothing, and bytes that
    are no UTF-8 become U+FFFD. A null or empty list is an empty text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(shared.value)
        known = range(len(pieces.text))
        for batch in batches:
            lengths = pc.list_value_length(batch.column("ids")).fill_null(0).to_pylist()
            for i, j in slices(lengths, SLICE_CHARS):
                found = [pieces.decode([p for p in ids or [] if p in known]) for ids in batch.column("ids")[i:j].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i:j], pa.array(found, pa.string())], ["doc_id", "text"])

    chosen = rows.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return chosen.mapInArrow(run, "doc_id long, text string")
