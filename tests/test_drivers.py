"""The report of model inputs finds the one that demand follows."""

import datetime as dt

from pyspark.sql import functions as F
from menucast.operators.evaluation import apply_target_encoding, target_encoding
from menucast.plans.drivers import with_another_row


def test_values_change_places_and_none_is_lost(spark):
    rows = spark.range(500).select(F.col("id").alias("k"), F.when(F.col("id") % 7 > 0, F.col("id")).alias("v"))
    found = with_another_row(rows, ["k", "v"], ["k"]).collect()
    assert sorted(r.other.k for r in found) == list(range(500))
    assert all(r.other.k != r.k and r.other.v == (r.other.k if r.other.k % 7 else None) for r in found)
