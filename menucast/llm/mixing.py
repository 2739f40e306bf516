"""Mixing of sources to target weights, to the word.

Every document gets a random key from a hash. Sorted by it, the documents of a
source are taken until their running total of words meets the source's budget,
the last one in part. A budget above the source's size starts another epoch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menucast.llm.common import SPAN, in_spans, running_totals, word_count
from menucast.session import cut_lineage


@dataclass(frozen=True)
class MixConfig:
    """``weights`` go round the sources in the order of their names, a missing source last."""

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5  # words of the mix for each word there is
    epochs: int = 2  # times that a document may be taken at most
    seed: int = 17


def source_targets(sizes: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """(source, source_size, target) from (source, source_size): words that the mix takes of each source.

    The words are shared out by weight. Where a share is above ``epochs`` times
    its source, the excess goes to the others by weight, until none is above.
    Each round brings two sums to the driver, however many sources there are.
    """
    ranked = running_totals(in_spans(sizes, F.col("source").asc_nulls_last()), None, [F.col("source").asc_nulls_last()], {"rank": F.lit(1)})
    weight = F.element_at(F.array(*map(F.lit, config.weights)), (F.col("rank") % len(config.weights) + 1).cast("int"))
    most = F.col("source_size") * config.epochs
    rows = cut_lineage(ranked.select("source", "source_size", weight.alias("weight"), most.alias("most")), "sources")
    words = (rows.agg(F.sum("source_size")).first()[0] or 0) * min(config.share, config.epochs)
    each, full = 0.0, None
    while True:  # words for each unit of weight; it only grows, so a full source stays full
        is_full = F.col("most") <= F.lit(each) * F.col("weight")
        count, taken, weights = rows.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("most"))), F.sum(F.when(~is_full, F.col("weight")))).first()
        if count == full or not weights:
            break
        each, full = (words - (taken or 0)) / weights, count
    return rows.select("source", "source_size", F.least(F.col("most").cast("double"), F.lit(each) * F.col("weight")).alias("target"))


def _taken(size: Column, before: Column, source_size: Column, target: Column) -> Column:
    """Words taken of a document that has ``before`` words of its source ahead of it."""
    budget = F.round(target).cast("long")
    rounds = F.when(source_size > 0, F.floor(budget / source_size)).otherwise(0)
    return (rounds * size + F.greatest(F.lit(0), F.least(size, budget - rounds * source_size - before))).cast("long")


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """How much of each document the mix takes: doc_id, source, size, source_size, target, taken; one row per input row.

    ``size`` counts words, 0 for null or empty texts; ``taken`` counts repeats.
    The document on which a source's budget ends is taken up to that word. The
    choice depends on seed, ids and texts alone, not on how the rows are stored;
    of rows equal in both, any may be the one that is cut.
    """
    spark = docs.sparkSession
    bits = max(1, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())
    rows = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", word_count("text").alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("key")).withColumn(SPAN, F.shiftrightunsigned("key", 64 - bits)), "mix")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), config)
    placed = running_totals(rows, "source", ["key", "doc_id"], {"before": F.col("size")}, beside=targets)
    taken = _taken(*map(F.col, ("size", "before", "source_size", "target")))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
