"""Near-duplicate groups by SimHash fingerprints and pigeonhole blocks.

Fingerprints are split into blocks. Two that differ in at most ``max_bits`` bits
agree on all but ``max_bits`` blocks, so they meet when joined on every choice of
the remaining ones; their Hamming distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menucast.llm.common import spread_join, texts
from menucast.llm.components import connected_components
from menucast.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
SMALL_BUCKET = 32


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set when
    over half of the shingles' hashes have it; a text of fewer words than a
    shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(first, last)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every document, null texts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fp"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, fp long")


def block_masks(n: int, max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks of all choices of blocks that close fingerprints may share.

    The more fingerprints there are, the more blocks are joined on together, so
    that unrelated ones seldom meet; any number of blocks finds every close pair.
    """
    shared = 1
    while shared < 4 and 2 ** (64 * shared // (max_bits + shared)) < n:
        shared += 1
    edges = np.linspace(0, 64, max_bits + shared + 1).astype(int).tolist()
    blocks = [(1 << j) - (1 << i) for i, j in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def bucket_links(bucket: np.ndarray, fps: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_bits`` in each bucket; ``bucket`` is sorted.

    Small buckets are compared pair by pair. A large one is searched outwards from
    one fingerprint after the other, comparing only with those not reached yet, so
    a dense group of near copies takes few passes and gives one link per member.
    """
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else np.zeros(1, np.int64)
    sizes = np.diff(cuts)
    left, right = [], []
    rest = np.repeat(np.where(sizes > SMALL_BUCKET, 0, sizes), sizes) - (np.arange(len(bucket)) - np.repeat(cuts[:-1], sizes))
    for step in range(1, int(sizes[sizes <= SMALL_BUCKET].max(initial=0))):
        i = np.flatnonzero(rest > step)
        i = i[np.bitwise_count(fps[i] ^ fps[i + step]) <= max_bits]
        left.append(fps[i])
        right.append(fps[i + step])
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        waiting = np.unique(fps[cuts[k]:cuts[k + 1]])
        while len(waiting) > 1:
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                one = reached.pop()
                close = np.bitwise_count(waiting ^ one) <= max_bits
                if close.any():
                    found = waiting[close]
                    left.append(np.full(len(found), one))
                    right.append(found)
                    reached.extend(found)
                    waiting = waiting[~close]
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def close_pairs(fps: DataFrame, n: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join up all of ``fps`` (distinct fp) within ``max_bits`` bits of each other."""
    keys = F.array(*(F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(block_masks(n, max_bits))))
    dealt = (fps.select("fp", F.explode(keys).alias("block")).select("fp", F.xxhash64("block.i", "block.key").alias("bucket"))
             .repartition("bucket").sortWithinPartitions("bucket"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(bucket: list, fp: list) -> pa.RecordBatch:
            a, b = bucket_links(np.concatenate(bucket), np.concatenate(fp).view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        buckets, held = [], []  # rows of the last bucket may go on in the next batch
        for batch in batches:
            bucket, fp = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "fp"))
            if not len(bucket):
                continue
            cut = int(np.searchsorted(bucket, bucket[-1])) if not buckets or bucket[0] != bucket[-1] or buckets[-1][-1] != bucket[0] else 0
            if cut or (buckets and buckets[-1][-1] != bucket[0]):
                yield linked([*buckets, bucket[:cut]], [*held, fp[:cut]])
                buckets, held = [], []
            buckets.append(bucket[cut:])
            held.append(fp[cut:])
        if buckets:
            yield linked(buckets, held)

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    component_id is the smallest doc_id reachable over fingerprints that differ
    in at most ``max_bits`` bits, the document's own included. Texts without
    words share fingerprint 0. Equal fingerprints are reduced to one before
    anything is compared.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = cut_lineage(
        marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "fingerprints")
    roots = connected_components(close_pairs(distinct.select("fp"), distinct.count(), max_bits))
    rooted = cut_lineage(
        distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
        .withColumn("root", F.coalesce("root", "fp")), "fingerprints")
    first = cut_lineage(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "fingerprints")
    grouped = cut_lineage(rooted.join(first, "root").select("fp", "copies", "component_id"), "fingerprints")
    return spread_join(marked, grouped, "fp", "copies").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
