"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row per distinct text, the rows whose digest the index lacks are found by a
sort-merge anti-join that shuffles the batch only, and those are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.llm.common import spread_join
from menucast.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


class DigestIndex:
    """Table (digest, keep_id): each known text and the id of the document that stands for it."""

    def __init__(self, spark: SparkSession, name: str, buckets: int = 64, path: str | None = None):
        """``path`` places the table; one that an earlier session left there is opened again."""
        self.spark, self.name, self.buckets = spark, name, buckets
        place = f"LOCATION '{path}'" if path else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {place}")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, groups: DataFrame) -> None:
        """Add the texts of ``groups`` (digest, keep_id; one row per digest) that the index lacks."""
        fresh = groups.select("digest", "keep_id").hint("merge").join(self.read().select("digest"), "digest", "left_anti")
        # stored first: a table can't be read and appended to in one statement
        fresh = cut_lineage(fresh, "digests")
        fresh.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.name)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest): SHA-256 of the text with each run of ASCII white space as one space; null is empty."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every document whether it stays, and add new texts to ``index``.

    Returns doc_id, keep_id, group_size (documents of this batch with the same
    text), kept and text_sha256, one row per input row. A text that the index
    already knows keeps the document of the earlier batch; otherwise the
    smallest doc_id of the batch stays. Null ids lose to any other; rows that
    repeat both id and text can't be told apart and get the same decision.
    """
    marked = cut_lineage(text_digests(docs, id_col, text_col), "digests")
    groups = cut_lineage(
        marked.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "digests")
    index.append(groups)
    known = cut_lineage(groups.select("digest", "group_size").hint("merge").join(index.read(), "digest"), "digests")
    return spread_join(marked, known, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_alone(docs: DataFrame) -> DataFrame:
    """``deduplicate`` against a new, empty index."""
    return deduplicate(docs, DigestIndex(docs.sparkSession, f"text_digests_{uuid.uuid4().hex}"))
