"""Fuzzy search for short licence notices in whole texts.

A notice with at most k errors, cut into k + 1 pieces, still holds one piece
unchanged. Exact search for the pieces finds candidate places; bounded-error
regular expressions verify them and give their spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menucast.llm.common import texts

#: Phrases that count as places when their words stand consecutively, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices searched with errors, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by": "cc",
    "creative commons attribution": "cc",
    "all rights reserved": "proprietary",
}

#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 10

#: Windows whose matches a scanner remembers for each notice.
KEPT_WINDOWS = 20_000

#: ASCII characters other than digits and letters end a word; all others are part of one.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class NoticeScanner:
    def __init__(self, notices: dict[str, str] = NOTICES, base: dict[str, str] = BASE_PHRASES,
                 chars_per_error: int = CHARS_PER_ERROR):
        self.base = [(f" {phrase} ".encode(), label) for phrase, label in base.items()]
        self.notices = []
        for notice, label in notices.items():
            allowed = len(notice) // chars_per_error
            cuts = [len(notice) * i // (allowed + 1) for i in range(allowed + 2)]
            seeds = [(notice[i:j].encode(), i) for i, j in zip(cuts, cuts[1:])]
            exact = regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice, literal_spaces=True)}){{e<={allowed}}}(?= )".encode())
            # texts repeat much of their boilerplate, and so its windows
            verify = lru_cache(KEPT_WINDOWS)(partial(_best_match, exact))
            self.notices.append((label, len(notice), allowed, seeds, verify))

    def scan(self, text: str) -> dict:
        words = text.encode().translate(WORD_BYTES).split()
        flat = b" " + b" ".join(words) + b" "
        starts, base_labels, spans = [], set(), []
        for phrase, label in self.base:
            word_at = _word_counter(flat)
            for at in _places(flat, phrase):
                starts.append(word_at(at))
                base_labels.add(label)
        for label, size, allowed, seeds, verify in self.notices:
            done, word_at = 0, _word_counter(flat)
            for at in sorted({p - i for seed, i in seeds for p in _places(flat, seed)}):
                begin, end = max(done, at - 2 * allowed - 1, 0), at + size + 2 * allowed + 2
                found = verify(flat[begin:end]) if begin < end else None
                if found:
                    start, n_words, errors, length = found
                    done = begin + start + length
                    first = word_at(begin + start) - 1
                    spans.append({"label": label, "first_word": first, "end_word": first + n_words, "errors": errors, "similarity": 1 - errors / size})
        return {
            "n_words": len(words), "n_base": len(starts),
            "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base_labels)),
            "labels": ",".join(sorted(base_labels | {s["label"] for s in spans})),
            "score": 1.0 if starts else max((s["similarity"] for s in spans), default=0.0),
            "spans": spans,
        }


def _best_match(pattern: regex.Pattern, window: bytes) -> tuple[int, int, int, int] | None:
    """Start, words, errors and length of the match with the fewest errors."""
    found = pattern.search(window)
    return found and (found.start(), len(found[0].split()), sum(found.fuzzy_counts), len(found[0]))


def _word_counter(text: bytes) -> Callable[[int], int]:
    """Counts the spaces before a place; places must not fall, as each count goes on from the last one."""
    last = count = 0

    def spaces_before(at: int) -> int:
        nonlocal last, count
        count += text.count(b" ", last, at)
        last = at
        return count

    return spaces_before


def _places(text: bytes, seed: bytes) -> Iterator[int]:
    at = text.find(seed)
    while at >= 0:
        yield at
        at = text.find(seed, at + 1)


RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                                  ("errors", pa.int64()), ("similarity", pa.float64())]))),
])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: exact phrase places, labels, a score from 0 to 1 and the verified notice spans.

    Words are counted from 0 in the lower-cased text. Null and empty texts have
    no words, no labels and score 0; repeated rows are scanned each on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices)
        for batch in batches:
            rows = [{"doc_id": i} | scanner.scan(t) for i, t in zip(batch.column("doc_id").to_pylist(), texts(batch, "text"))]
            yield pa.RecordBatch.from_pylist(rows, RESULT)

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double, spans array<struct<label:string,first_word:long,end_word:long,errors:long,similarity:double>>")
