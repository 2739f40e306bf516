"""Conversations rebuilt from the passages that replies quote.

Each message is split into its own words and the passages it quotes, by level of
nesting. Hashes of normalised quotes are joined to the messages that said the
same first; following these links up gives each message its conversation, its
depth in it and its text without quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menucast.llm.common import spread_join, texts
from menucast.session import cut_lineage

MARKS = re.compile(r"(?:[ \t]*>)+")
#: A line that only says who wrote what is quoted below it.
INTRODUCTION = re.compile(r"^\S.{0,200}(?:wrote|writes|schrieb|a écrit|escribió)\s*:\s*$", re.I)


def _lines(text: str) -> Iterator[tuple[int, str | None]]:
    """Level of nesting and words of each line; None for the words of an introduction."""
    lines = [(m[0].count(">"), line[m.end():]) if (m := MARKS.match(line)) else (0, line) for line in text.splitlines()]
    for i, (level, line) in enumerate(lines):
        after = next((depth for depth, rest in lines[i + 1:i + 3] if rest.strip()), 0)
        introduces = after > level and INTRODUCTION.match(line.strip())
        yield level, None if introduces else line.removeprefix(" ") if level else line


def levels(text: str) -> list[str]:
    """A message's own text, then what it quotes at each level, without marks and introductions."""
    found: list[list[str]] = [[]]
    for level, line in _lines(text):
        if line is None:
            continue
        while len(found) <= level:
            found.append([])
        found[level].append(line)
    return ["\n".join(part).strip() for part in found]


def quoted_passages(text: str) -> list[tuple[int, str, str]]:
    """(level, passage, what the passage quotes itself) of each quote, in the order they begin.

    Words of a lower level and introductions end a passage; deeper quotes and empty lines don't.
    """
    found: list[tuple[int, list[str], list[str]]] = []
    unfinished: list[tuple[int, list[str], list[str]]] = []  # by rising level
    for level, line in _lines(text):
        if line is not None and not line.strip():
            for depth, own, _ in unfinished:
                if depth >= level:
                    own.append("")
            continue
        while unfinished and unfinished[-1][0] > level:
            unfinished.pop()
        if line is None or not level:
            continue
        if not unfinished or unfinished[-1][0] < level:
            unfinished.append((level, [], []))
            found.append(unfinished[-1])
        unfinished[-1][1].append(line)
        if len(unfinished) > 1 and unfinished[-2][0] == level - 1:
            unfinished[-2][2].append(line)
    return [(level, "\n".join(own).strip(), "\n".join(quoted)) for level, own, quoted in found]


def _key(*passages: str) -> int | None:
    """Hash of passages in lower case with single spaces; None if the first one is empty."""
    plain = [" ".join(p.lower().split()) for p in passages]
    return xxhash.xxh3_64_intdigest("\n".join(plain).encode()) - 2**63 if plain[0] else None


def _keys(own: str, quoted: str) -> list[tuple[int, int, int | None]]:
    """Keys of a text, each after its order: minus the length it stands for, and its kind.

    Surest is a text together with what that text quotes itself, next the whole text, then its paragraphs.
    """
    return [(-len(own), 0, _key(own, quoted)), (-len(own), 1, _key(own)), *((-len(p), 2, _key(p)) for p in re.split(r"\n\s*\n", own))]


def _said(text: str) -> list[int | None]:
    """What a message can be quoted by."""
    return [key for *_, key in _keys(*[*levels(text), ""][:2])]


def _quoted(text: str) -> list[int]:
    """What a message quotes: the nearest level first, in each level the longest passage first."""
    keys = sorted((level, *key) for level, own, quoted in quoted_passages(text) for key in _keys(own, quoted) if key[2] is not None)
    return list(dict.fromkeys(key for *_, key in keys))


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, text) of every message, in reply order.

    A message answers the earliest one that said what it quotes, where ids rise
    with time. Deeper quotes count where no message said the nearer ones; quotes that no earlier message holds are dropped and leave it the
    start of a conversation. Messages that say and quote the same can't be told
    apart, so answers go to the first of them. Null and empty texts start their own
    conversation; repeated rows are kept once; rows without an id are left out.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = texts(batch, "text")
            keys = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("message_id"), pa.array([levels(t)[0] for t in rows], pa.string()), pa.array(map(_said, rows), keys),
                 pa.array(map(_quoted, rows), keys)],
                ["message_id", "text", "said", "quoted"])

    chosen = messages.select(F.col(id_col).cast("long").alias("message_id"), F.col(text_col).alias("text")).where("message_id is not null")
    parsed = cut_lineage(chosen.mapInArrow(parse, "message_id long, text string, said array<long>, quoted array<long>"), "messages")

    asked = cut_lineage(parsed.select("message_id", F.posexplode("quoted").alias("rank", "key")).where("key is not null"), "messages")
    first = parsed.select("message_id", F.explode("said").alias("key")).where("key is not null").groupBy("key").agg(F.min("message_id").alias("parent_id"))
    sources = cut_lineage(asked.groupBy("key").agg(F.count("*").alias("n")).join(first, "key"), "messages")
    parents = (spread_join(asked, sources, "key", "n").where("parent_id < message_id")
               .groupBy("message_id").agg(F.min(F.struct("rank", "parent_id")).parent_id.alias("parent_id")))
    placed = _places(cut_lineage(parents, "messages"))
    return (parsed.groupBy("message_id").agg(F.min("text").alias("text")).join(placed, "message_id", "left")
            .select(F.coalesce("conversation_id", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "message_id", "parent_id", "text")
            .repartitionByRange("conversation_id", "depth", "message_id").sortWithinPartitions("conversation_id", "depth", "message_id"))


def _places(parents: DataFrame) -> DataFrame:
    """Follow links (message_id, parent_id) to the top: conversation_id and depth.

    Each round doubles the steps, and only messages that aren't at their top yet take part in it.
    """
    state = cut_lineage(parents.select("message_id", "parent_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"),
                                       F.lit(True).alias("open")), "messages")
    while not state.where("open").isEmpty():
        up = state.select(F.col("message_id").alias("top"), F.col("top").alias("next_top"), F.col("depth").alias("more"))
        moved = state.where("open").join(up, "top", "left").select(
            "message_id", "parent_id", F.coalesce("next_top", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next_top").isNotNull().alias("open"))
        state = cut_lineage(moved.unionByName(state.where("not open")), "messages")
    return state.select("message_id", "parent_id", F.col("top").alias("conversation_id"), "depth")
