"""Demand over periods of days, and lasting trends.

Lines collapse to one row per dish and day, or dish and week, before any window,
so what a dish brings together is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.operators import sales as sales_ops
from menucast.plans.demand import SALES_FACT_SQL, WEEKLY_DEMAND_SQL, weekly_demand
from menucast.sources.tables import SalesTables

YEAR = 364  # whole weeks, so that weekdays match


def trailing_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of each dish over the last 28 and 364 days of every sales day, and the same 28 days a year earlier.

    The windows go by distance in days, so days without sales add nothing and are
    not skipped over. The year before is NULL where the dish was not yet sold.
    """
    t = SalesTables(spark, base_dir)
    fact = sales_ops.sales_fact(t.items, t.tickets, t.dishes).where(F.col("sale_date").isNotNull())
    days = fact.groupBy("dish_id", "sale_date").agg(F.sum("quantity").alias("units"))
    by_day = Window.partitionBy("dish_id").orderBy(F.unix_date("sale_date"))
    units = lambda first, last: F.sum("units").over(by_day.rangeBetween(first, last))
    was_sold = F.date_sub("sale_date", YEAR + 27) >= F.min("sale_date").over(by_day)
    return days.select(
        "dish_id", "sale_date", units(-27, 0).alias("units_28"), units(-YEAR + 1, 0).alias("units_364"),
        F.when(was_sold, F.coalesce(units(-YEAR - 27, -YEAR), F.lit(0))).alias("units_28_last_year"))


def median_slope(week: pd.Series, y: pd.Series) -> float:
    """Median slope of all pairs of a series' rows: half of the rows can be wrong before it is."""
    order = np.argsort(week.to_numpy())
    x, v = week.to_numpy()[order].astype(float), y.to_numpy()[order]
    slopes = [(v[i + 1:] - v[i]) / (x[i + 1:] - x[i]) for i in range(len(x) - 1)]
    return float(np.median(np.concatenate(slopes))) if slopes else None


def demand_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting growth or decline of each dish's weekly demand in units per week, by the median of pairwise slopes.

    A dish has one row per calendar week at most; all its pairs are weighed in one array, never as rows.
    """
    slope = F.pandas_udf(median_slope, "double")
    weeks = weekly_demand(spark, base_dir).select("dish_id", (F.unix_date("week_start") / 7).alias("week"), "y")
    trends = weeks.groupBy("dish_id").agg(slope("week", "y").alias("trend"))
    return weeks.groupBy("dish_id").agg(F.count("*").alias("weekly_rows"), F.median("y").alias("median_y")).join(trends, "dish_id").select(
        "dish_id", "weekly_rows", "median_y", "trend")


TRAILING_DEMAND_SQL = f"""
WITH d AS (SELECT dish_id, sale_date, SUM(quantity) AS q FROM ({SALES_FACT_SQL}) WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT a.dish_id, a.sale_date,
       CAST(SUM(CASE WHEN a.sale_date - b.sale_date <= 27 THEN b.q END) AS BIGINT) AS units_28,
       CAST(SUM(CASE WHEN a.sale_date - b.sale_date <= 363 THEN b.q END) AS BIGINT) AS units_364,
       CASE WHEN MAX(a.sale_date - b.sale_date) >= 391
            THEN CAST(COALESCE(SUM(CASE WHEN a.sale_date - b.sale_date BETWEEN 364 AND 391 THEN b.q END), 0) AS BIGINT) END AS units_28_last_year
FROM d a JOIN d b ON a.dish_id = b.dish_id AND b.sale_date <= a.sale_date
GROUP BY ALL
"""

DEMAND_TRENDS_SQL = f"""
WITH w AS ({WEEKLY_DEMAND_SQL}),
s AS (SELECT a.dish_id, median((b.y - a.y) * 7 / (b.week_start - a.week_start)) AS trend
      FROM w a JOIN w b ON a.dish_id = b.dish_id AND a.week_start < b.week_start GROUP BY ALL)
SELECT dish_id, COUNT(*) AS weekly_rows, median(y) AS median_y, ANY_VALUE(trend) AS trend FROM w LEFT JOIN s USING (dish_id) GROUP BY ALL
"""
