"""Menu prices: the valid entries of the price list, and the price in force on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_entries(dish_prices: DataFrame) -> DataFrame:
    """(dish_id, valid_from, price) with a finite price; of several entries for a day the one with the largest id."""
    finite = dish_prices.where(F.col("price").isNotNull() & (F.abs("price") < float("inf")))
    return finite.groupBy("dish_id", "valid_from").agg(F.max_by("price", "id").alias("price"))


def with_price_in_force(days: DataFrame, dish_prices: DataFrame) -> DataFrame:
    """``days`` (dish_id, day, ...) with the newest menu price on or before each day, NULL before a dish's first.

    Days and price entries of a dish are read in one ordered pass, so no day meets every price.
    """
    entries = price_entries(dish_prices).select("dish_id", F.col("valid_from").alias("day"), F.col("price").alias("_entry"), F.lit(True).alias("_is_entry"))
    in_order = Window.partitionBy("dish_id").orderBy("day", F.col("_is_entry").isNull())
    return (days.unionByName(entries, allowMissingColumns=True)
            .withColumn("price", F.last("_entry", ignorenulls=True).over(in_order))
            .where(F.col("_is_entry").isNull()).drop("_entry", "_is_entry"))
