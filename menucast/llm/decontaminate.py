"""Find benchmark items in training texts, edited copies included.

The items' rare word n-grams are the seeds: a document that holds one may copy
the item there. Smith-Waterman alignment of the surrounding passage with the
item then tells how much of it was copied, over replaced, added and lost words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menucast.llm.common import texts

WORD = re.compile(r"[^\W_]+")
SEED_WORDS = 3
MIN_IDENTITY = 0.8
MIN_COVERAGE = 0.5
#: A copy has this many words of the item at least, or all of a shorter one: half a short question is common speech.
MIN_MATCHED = 8
#: What a match and an error count. The first pair spans all edits of a copy. Where what it spans has too many, the
#: second finds the part that passes: there an error costs just less than the four matches that go with it at MIN_IDENTITY.
COSTS = ((2, -1), (10, -39))
BLOCK_BYTES = 8_000_000

COLUMNS = ["doc_id", "item_id", "identity", "coverage", "first_word", "end_word"]
SCHEMA = "doc_id long, item_id long, identity double, coverage double, first_word long, end_word long"


@dataclass
class SeedIndex:
    """Word n-grams of a block of benchmark items. ``where`` lists (item, place in it) for each n-gram's number."""

    items: dict[int, np.ndarray]
    vocabulary: dict[str, int]
    grams: np.ndarray
    where: list[list[tuple[int, int]]]
    rare: np.ndarray | None = None

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> SeedIndex:
        vocabulary: dict[str, int] = {}
        items = {i: np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in WORD.findall(text.lower())], np.int64)
                 for i, text in rows}
        places = defaultdict(list)
        for i, words in items.items():
            for at, gram in enumerate(_grams(words, len(vocabulary) + 1).tolist()):
                places[gram].append((i, at))
        grams = np.array(sorted(places), np.int64)
        return cls(items, vocabulary, grams, [places[g] for g in grams.tolist()])

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A text's word numbers (0: in no item), and the places and numbers of the items' n-grams in it."""
        number = self.vocabulary.get
        words = np.array([number(w, 0) for w in WORD.findall(text.lower())], np.int64)
        grams = _grams(words, len(self.vocabulary) + 1)
        known = np.flatnonzero(grams)
        at = np.searchsorted(self.grams, grams[known])
        at[at == len(self.grams)] = 0
        hit = self.grams[at] == grams[known] if len(self.grams) else np.zeros(0, bool)
        return words, known[hit], at[hit]

    def keep_rare(self, counts: np.ndarray) -> None:
        """Mark as seeds all n-grams of an item but its most frequent ones.

        An alignment that passes leaves at least ``least_grams`` n-grams of the
        item whole. One fewer are set aside, so no copy loses its last seed.
        """
        own = defaultdict(set)
        for gram, places in enumerate(self.where):
            for item, _ in places:
                own[item].add(gram)
        self.rare = np.zeros(len(self.grams), bool)
        for item, grams in own.items():
            by_count = sorted(grams, key=lambda g: (counts[g], g))
            self.rare[by_count[:max(1, len(by_count) - least_grams(len(self.items[item])) + 1)]] = True


def _grams(words: np.ndarray, base: int) -> np.ndarray:
    """A number for each word n-gram, 0 where a word is in no item."""
    n = len(words) - SEED_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64)
    total, known = np.zeros(n, np.int64), np.ones(n, bool)
    for k in range(SEED_WORDS):
        total = total * base + words[k:k + n]
        known &= words[k:k + n] > 0
    return np.where(known, total, 0)


def least_matched(n_words: int) -> float:
    """Words of an item that a passing alignment matches at least."""
    return max(MIN_COVERAGE * n_words, min(n_words, MIN_MATCHED))


def least_grams(n_words: int) -> int:
    """Whole n-grams that a passing alignment has at least.

    With m matched words and up to a quarter of m errors there are at most m / 4 + 1
    runs of matches, and each run is SEED_WORDS - 1 n-grams shorter than its words.
    """
    matched = least_matched(n_words)
    errors = matched * (1 / MIN_IDENTITY - 1)
    return max(1, int(np.ceil(matched - (SEED_WORDS - 1) * (errors + 1))))


def align(item: np.ndarray, passage: np.ndarray, match: int = COSTS[0][0], error: int = COSTS[0][1]) -> tuple[int, int, int, int]:
    """Smith-Waterman alignment of word numbers: matched words, alignment columns, start and end in the passage."""
    n, m = len(item), len(passage)
    score = np.zeros((n + 1, m + 1), np.int32)
    ramp = -error * np.arange(m + 1, dtype=np.int32)
    for i in range(1, n + 1):
        row = np.zeros(m + 1, np.int32)
        row[1:] = np.maximum(score[i - 1, :-1] + np.where(passage == item[i - 1], match, error), score[i - 1, 1:] + error)
        score[i] = np.maximum(np.maximum.accumulate(row + ramp) - ramp, 0)  # gaps within the row
    i, j = divmod(int(score.argmax()), m + 1)
    end, same, columns = j, 0, 0
    while score[i, j] > 0:
        equal = item[i - 1] == passage[j - 1]
        if score[i, j] == score[i - 1, j - 1] + (match if equal else error):
            i, j, same = i - 1, j - 1, same + bool(equal)
        elif score[i, j] == score[i - 1, j] + error:
            i -= 1
        else:
            j -= 1
        columns += 1
    return same, columns, j, end


def copies(text: str, index: SeedIndex) -> Iterator[tuple[int, float, float, int, int]]:
    """The best passing alignment of each item in a text: item, identity, coverage, first and end word."""
    words, places, grams = index.find(text)
    if not len(places) or not index.rare[grams].any():
        return
    hits = defaultdict(list)
    for at, gram in zip(places.tolist(), grams.tolist()):
        for item, inside in index.where[gram]:
            hits[item].append((at, inside, index.rare[gram]))
    for item, found in hits.items():
        n = len(index.items[item])
        if len(found) < least_grams(n) or not any(rare for *_, rare in found):
            continue
        best, covered = None, -1
        for k, (at, inside, rare) in enumerate(found):
            begin, end = max(0, at - inside - n), at - inside + 2 * n
            if at < covered or not rare:
                continue
            near = sum(begin <= p < end for p, *_ in found[max(0, k - 2 * n):k + 4 * n])
            if near < least_grams(n):
                continue
            for costs in COSTS:
                same, columns, first, last = align(index.items[item], words[begin:end], *costs)
                if same >= MIN_IDENTITY * columns and same >= least_matched(n):
                    best = max(best or (0,), (same / n, same / columns, -begin - first, begin + last))
                    break
            covered = begin + last
        if best:
            yield item, best[1], best[0], -best[2], best[3]


def benchmark_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[SeedIndex]:
    """The items in blocks of about BLOCK_BYTES of text, so that each can be sent to all executors."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).collect()
        if rows:
            yield SeedIndex.build([(r.id, r.text) for r in rows])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it copies, with the best alignment.

    A copy has at least MIN_IDENTITY equal words in the alignment and covers
    MIN_COVERAGE of the item, with MIN_MATCHED words or the whole item. Words are runs of letters and digits in lower case.
    Items and texts that are null, empty or shorter than SEED_WORDS match nothing;
    items with equal texts are each reported; repeated documents are reported for
    each row. The benchmark goes over all documents block by block.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    result = spark.createDataFrame([], SCHEMA)
    for index in benchmark_blocks(benchmark):
        result = result.unionByName(_search(chosen, index))
    return result


def _search(docs: DataFrame, index: SeedIndex) -> DataFrame:
    context = docs.sparkSession.sparkContext
    plain = context.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(plain.value.grams), np.int64)
        for batch in batches:
            for text in texts(batch, "text"):
                total[np.unique(plain.value.find(text)[2])] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.zeros(len(index.grams), np.int64)
    for gram, n in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    index.keep_rare(counts)
    seeds = context.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *copy) for i, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")) for copy in copies(text, seeds.value)]
            yield pa.RecordBatch.from_pylist([dict(zip(COLUMNS, row)) for row in found], pa.schema(
                [(c, pa.float64() if c in ("identity", "coverage") else pa.int64()) for c in COLUMNS]))

    return docs.mapInArrow(search, SCHEMA)
