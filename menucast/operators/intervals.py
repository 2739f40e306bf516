"""Joins of periods that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overlap_join(left: DataFrame, right: DataFrame, key: str, bucket_days: int = 91) -> DataFrame:
    """Pairs of rows with equal ``key`` whose periods share a day.

    ``left`` has columns start and end, ``right`` from and to: first and last
    days, none missing. Each period is dealt to the time buckets that it touches,
    so the join is on key and bucket. A pair meets in every shared bucket and is
    kept in the first one only. Periods that end before they start match nothing.
    """
    bucket = lambda day: F.floor(F.unix_date(day) / bucket_days)
    dealt = lambda rows, first, last: rows.where(F.col(first) <= F.col(last)).withColumn("_bucket", F.explode(F.sequence(bucket(first), bucket(last))))
    pairs = dealt(left, "start", "end").join(dealt(right, "from", "to"), [key, "_bucket"])
    shared: Column = F.greatest("start", "from")
    return pairs.where((shared <= F.least("end", "to")) & (F.col("_bucket") == bucket(shared))).drop("_bucket")
