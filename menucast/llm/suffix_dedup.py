"""Passages that repeat across documents, found by the hashes of all runs of words.

Consecutive runs of MIN_WORDS words that have the same least word k-gram make up
a stretch, named by that k-gram. Equal runs lie in stretches of one name, so a name that
one document alone has needs no further look. Where all stretches of a name are
equal they are repeated as a whole; otherwise their runs are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menucast.llm.common import spread_join, texts
from menucast.session import cut_lineage

MIN_WORDS = 51
GRAM_WORDS = 32
#: Every run of MIN_WORDS words has this many k-grams.
WINDOW = MIN_WORDS - GRAM_WORDS + 1

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Stretches:
    """The stretches of a text: ``names``, first runs ``starts`` and, one behind the last run, ``ends``."""

    def __init__(self, text: str):
        words = word_hashes(text)
        self.starts = self.ends = np.zeros(0, np.int64)
        self.names = np.zeros(0, np.uint64)
        if len(words) < MIN_WORDS:
            return
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_ODD, len(words)), dtype=np.uint64)])
        self._shifts = _powers(_INVERSE, len(self._sums))
        places = np.arange(len(words) - GRAM_WORDS + 1)
        least = _sliding_minimum(self._hashes(places, places + GRAM_WORDS))
        cuts = np.flatnonzero(np.r_[True, least[1:] != least[:-1], True])
        self.starts, self.ends = cuts[:-1], cuts[1:]
        self.names = least[self.starts]

    def _hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``begin`` to ``end``, wherever they stand."""
        out = (self._sums[end] - self._sums[begin]) * self._shifts[begin]
        out ^= out >> np.uint64(31)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        return out ^ (out >> np.uint64(29))

    def digests(self) -> np.ndarray:
        """A hash of all words of each stretch."""
        return self._hashes(self.starts, self.ends + MIN_WORDS - 1) if len(self.starts) else self.names

    def runs(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, hash) of each run in the stretches of these names."""
        chosen = np.repeat(np.isin(self.names, names), self.ends - self.starts)
        places = np.flatnonzero(chosen)
        return places, self._hashes(places, places + MIN_WORDS) if len(places) else self.names[:0]


def _sliding_minimum(values: np.ndarray) -> np.ndarray:
    """Minimum of every WINDOW values in a row, by doubling."""
    out, size = values, 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        out = np.minimum(out[:-step], out[step:])
        size += step
    return out


def _new_here(values: np.ndarray) -> np.ndarray:
    """True where a value stands for the first time."""
    out = np.zeros(len(values), bool)
    out[np.unique(values, return_index=True)[1]] = True
    return out


def _holders(rows: DataFrame, key: str, *more) -> DataFrame:
    """The first and the last document of each key that several have, where it stands in them, and the key's rows ``n``."""
    once = F.when(F.col("new"), F.col("doc_id"))
    return cut_lineage(
        rows.groupBy(key).agg(
            F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
            F.min_by("at", once).alias("low_at"), F.max_by("at", once).alias("high_at"), *more).where("low < high"), "holders")


def _shared(rows: DataFrame, holders: DataFrame, key: str) -> DataFrame:
    """Each row of a shared key as a passage, beside the first document that has it, or the last one if it is the first."""
    is_first = F.col("doc_id") == F.col("low")
    return spread_join(rows, holders, key, "n").select(
        "doc_id", F.col("at").alias("first_word"), (F.col("at") + F.col("runs") + (MIN_WORDS - 1)).alias("end_word"),
        F.when(is_first, F.col("high")).otherwise(F.col("low")).alias("other_doc_id"),
        F.when(is_first, F.col("high_at")).otherwise(F.col("low_at")).alias("other_first_word"), is_first.alias("is_first"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of MIN_WORDS or more words that a document shares with another one.

    Returns doc_id, first_word, end_word, other_doc_id, other_first_word and
    is_first (of all documents that hold it, this one has the smallest id).
    Overlapping matches are merged if is_first is the same for them. Words end at
    ASCII white space; runs with equal 64-bit hashes count as equal. Repeats
    inside one document don't count, nor do null, empty or shorter texts; rows
    without an id are left out, and rows that share an id are one document.
    """
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
                found = Stretches(text)
                if len(found.names):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.names.view(np.int64)), pa.array(np.full(len(found.names), doc)), pa.array(found.starts.astype(np.int32)),
                         pa.array((found.ends - found.starts).astype(np.int32)), pa.array(found.digests().view(np.int64)), pa.array(_new_here(found.names))],
                        ["name", "doc_id", "at", "runs", "digest", "new"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, names in zip(batch.column("doc_id").to_pylist(), texts(batch, "text"), batch.column("names").to_pylist()):
                places, hashes = Stretches(text).runs(np.array(names, np.int64).view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(places), doc)), pa.array(places.astype(np.int32)), pa.array(_new_here(hashes))],
                    ["run", "doc_id", "at", "new"])

    stretches = cut_lineage(chosen.mapInArrow(split, "name long, doc_id long, at int, runs int, digest long, new boolean"), "stretches")
    named = _holders(stretches, "name", (F.min("digest") == F.max("digest")).alias("alike"))
    whole = _shared(stretches, named.where("alike"), "name")

    differing = spread_join(stretches.select("name", "doc_id"), named.where("not alike").select("name", "n"), "name", "n")
    names = differing.groupBy("doc_id").agg(F.collect_set("name").alias("names"))  # as many as the text has words at most
    runs = cut_lineage(chosen.join(names, "doc_id").mapInArrow(compare, "run long, doc_id long, at int, new boolean"), "runs")
    single = _shared(runs.withColumn("runs", F.lit(1)), _holders(runs, "run"), "run")

    by_place = Window.partitionBy("doc_id", "is_first").orderBy("first_word", "end_word")
    reach = F.max("end_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    matches = whole.unionByName(single).withColumn("starts", F.coalesce(F.col("first_word") > reach, F.lit(True)).cast("int"))
    matches = matches.withColumn("passage", F.sum("starts").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    return matches.groupBy("doc_id", "is_first", "passage").agg(
        F.min("first_word").cast("long").alias("first_word"), F.max("end_word").cast("long").alias("end_word"), F.min("other_doc_id").alias("other_doc_id"),
        F.min_by("other_first_word", F.struct("other_doc_id", "other_first_word")).cast("long").alias("other_first_word"),
    ).select("doc_id", "first_word", "end_word", "other_doc_id", "other_first_word", "is_first")
