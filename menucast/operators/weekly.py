"""Weekly dataset: price imputation, rolling price, monthly seasonal factors.

Windows are partitioned by dish and ordered by week. A dish has at most one row
per calendar week, so a window partition is bounded by the calendar span (about
52 rows per year) however many sales a dish has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.config import ForecastConfig

SEASONAL_DESCRIPTION = "Monthly seasonal factor computed from weekly dish demand"


def dish_window() -> Window:
    return Window.partitionBy("dish_id").orderBy("week_start")


def impute_price(weekly: DataFrame) -> DataFrame:
    """Fill missing weekly prices with the dish mean, then the overall mean, and clip negatives to 0.

    The overall mean is taken over every row of the column after the dish-level
    fill, so each row weighs the same. It is one scalar, computed by a two-level
    aggregate and read back to the driver.
    """
    per_dish = weekly.groupBy("dish_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.avg("price").alias("_mean")
    )
    overall = per_dish.agg(
        (F.sum(F.col("_rows") * F.col("_mean")) / F.sum(F.when(F.col("_mean").isNotNull(), F.col("_rows"))))
        .alias("m")
    ).first()["m"]
    filled = F.coalesce(F.col("price"), F.avg("price").over(Window.partitionBy("dish_id")))
    if overall is not None:
        filled = F.coalesce(filled, F.lit(float(overall)))
    clipped = F.when(filled < 0, F.lit(0.0)).otherwise(filled)
    return weekly.withColumn("price", clipped)


def rolling_price(weekly: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Mean non-NULL price of the row and up to ``price_window - 1`` rows before it, per dish."""
    frame = dish_window().rowsBetween(-(cfg.price_window - 1), 0)
    return weekly.withColumn("avg_price_last4", F.avg("price").over(frame))


def monthly_factors(weekly: DataFrame) -> DataFrame:
    """Mean demand per calendar month of ``week_start``, relative to the plain mean of the monthly means.

    The result has at most 12 rows, so the normalising window runs over a frame
    whose size is fixed by the calendar.
    """
    monthly = weekly.groupBy(F.month("week_start").alias("month")).agg(F.avg("y").alias("mean_y"))
    divisor = F.avg("mean_y").over(Window.partitionBy(F.lit(0)))
    return monthly.select(
        F.col("month").cast("int").alias("month"),
        "mean_y",
        (F.col("mean_y") / F.when(divisor == 0, F.lit(1.0)).otherwise(divisor)).alias("factor"),
    )


def attach_factor(weekly: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``seasonal_factor_weekly`` from a month-to-factor table (at most 12 rows); 1.0 when absent."""
    f = F.broadcast(factors.select("month", F.col("factor").alias("_factor")))
    return (
        weekly.withColumn("_month", F.month("week_start"))
        .join(f, F.col("_month") == F.col("month"), "left")
        .withColumn("seasonal_factor_weekly", F.coalesce(F.col("_factor"), F.lit(1.0)))
        .drop("_month", "month", "_factor")
    )


WEEKLY_DATASET_COLUMNS = [
    "dish_id", "dish_name", "dish_category", "week_start", "y", "price", "avg_price_last4",
    "seasonal_factor_weekly",
]


def weekly_dataset(weekly: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> tuple[DataFrame, DataFrame]:
    """Weekly demand with imputed and rolling prices and the seasonal factor; also returns the factors."""
    factors = monthly_factors(weekly)
    priced = rolling_price(impute_price(weekly), cfg)
    return attach_factor(priced, factors).select(*WEEKLY_DATASET_COLUMNS), factors


def stored_factor_lookup(spark: SparkSession, seasonal_factors: DataFrame) -> DataFrame:
    """One row per month 1-12: the latest stored whole-month factor, or 1.0 with ``found`` false."""
    candidates = seasonal_factors.where(
        (F.col("day_of_week") == 0) & F.col("factor").isNotNull() & ~F.isnan("factor")
    )
    latest = candidates.groupBy("month").agg(F.max_by("factor", "created_at").alias("_factor"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(F.broadcast(latest), "month", "left").select(
        "month",
        F.coalesce(F.col("_factor"), F.lit(1.0)).alias("factor"),
        F.col("_factor").isNotNull().alias("found"),
    )


def factor_rows(factors: DataFrame, created_at=None) -> DataFrame:
    """Stored seasonal-factor rows for freshly computed monthly factors (new ids, whole-month rows)."""
    ts = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    return factors.select(
        F.expr("uuid()").alias("id"),
        ts.alias("created_at"),
        F.col("month").cast("int").alias("month"),
        F.lit(0).alias("day_of_week"),
        F.col("factor").cast("double").alias("factor"),
        F.lit(SEASONAL_DESCRIPTION).alias("description"),
    )
