"""Helpers shared by the corpus operators."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menucast.session import cut_lineage

HEAVY_PARTS = 512
WORD = r"[^\x20\x09-\x0D]+"
#: Column that numbers the ranges of a sorted table, see ``in_spans``.
SPAN = "_span"


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The batch's texts, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def slices(lengths: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose lengths add up to about ``limit``, one item at least."""
    begin = size = 0
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield begin, i
            begin, size = i, 0
        size += n
    if lengths:
        yield begin, len(lengths)


def spread_join(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` to one record per key, safe when few keys hold most rows.

    ``size`` counts the rows of each key. Fewer than HEAVY_PARTS keys can each
    hold over a HEAVY_PARTS-th of all rows, so their records are broadcast and
    their rows stay where they are; all other keys are small and meet in a
    shuffled join. Both inputs are read twice and should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_heavy = F.col(size) * HEAVY_PARTS > F.lit(total)
    heavy = groups.where(is_heavy)
    hot = rows.join(F.broadcast(heavy), key)
    rest = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(groups.where(~is_heavy), key)
    return hot.unionByName(rest)


def in_spans(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows``, stored in ranges of ``order`` of about equal size that the column SPAN numbers in rising order.

    Rows that are equal in ``order`` may lie in several ranges, so that none gets too large.
    """
    spread = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order, "_row")
    return cut_lineage(spread.drop("_row").withColumn(SPAN, F.spark_partition_id()), "spans")


def running_totals(rows: DataFrame, group: str | None, order: list, totals: dict[str, Column],
                   total: Callable = F.sum, plus: Callable = operator.add, beside: DataFrame | None = None) -> DataFrame:
    """``rows`` with a column for each of ``totals``: the total of its values over the earlier rows of the same group.

    ``rows`` is a stored table whose column SPAN rises with ``order`` within every
    group. Totals of whole spans are added up apart, so a group of any size is
    worked on span by span. Null is a group like any other. ``beside`` has one
    row for each group, whose other columns are added too.
    """
    key = F.struct(*[group] if group else [], SPAN)
    rows = rows.withColumn("_key", key)
    spans = rows.groupBy("_key").agg(*[total(c).alias(f"_{n}") for n, c in totals.items()])
    earlier = Window.partitionBy(*[f"_key.{group}"] if group else []).orderBy(f"_key.{SPAN}").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_key", *[F.coalesce(total(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in totals])
    if beside is not None:
        spans = spans.join(beside.withColumnRenamed(group, "_group"), F.col(f"_key.{group}").eqNullSafe(F.col("_group"))).drop("_group")
    before = Window.partitionBy("_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.select("*", *[F.coalesce(total(c).over(before), F.lit(0)).alias(n) for n, c in totals.items()]).join(spans, "_key")
    return found.withColumns({n: plus(F.col(n), F.col(f"_{n}")) for n in totals}).drop("_key", *[f"_{n}" for n in totals])
