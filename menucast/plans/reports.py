"""Sales reports: totals with subtotals, prices in sales gaps, and the reach of categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.functions.columns import clean_label
from menucast.operators import sales as sales_ops
from menucast.operators.intervals import overlap_join
from menucast.operators.prices import price_entries, with_price_in_force
from menucast.plans.demand import QUANTITY_UNITS_SQL, WEEKLY_DEMAND_SQL, weekly_demand
from menucast.session import cut_lineage
from menucast.sources.tables import SalesTables, read_table

#: Precision of the stored sketches: a relative error of about 1.3% (one standard deviation).
SKETCH_BITS = 13


def _ticket_lines(t: SalesTables) -> DataFrame:
    """Lines of active dishes with their ticket and cleaned category."""
    return sales_ops.sales_fact(t.items, t.tickets, t.dishes, by=("sale_id",)).select(
        "sale_id", "dish_id", "sale_date", "quantity", clean_label("dish_category").alias("category"))


def sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and tickets per month, category and dish, with subtotals and a grand total; ``level`` names each row's.

    A ticket counts once at each level, on the first of its lines there. These
    marks add up like units do, so lines are summed to days once, and all levels
    follow from the daily sums.
    """
    first = lambda *by: (F.row_number().over(Window.partitionBy("sale_id").orderBy(*by)) == 1).cast("long")
    of = lambda *by: (F.row_number().over(Window.partitionBy("sale_id", *by).orderBy("dish_id")) == 1).cast("long")
    lines = _ticket_lines(SalesTables(spark, base_dir)).select(
        "dish_id", "category", F.col("sale_date").alias("day"), "quantity",
        of("category", "dish_id").alias("dish"), of("category").alias("per_category"), first("category", "dish_id").alias("per_month"))
    sums = ("quantity", "dish", "per_category", "per_month")
    days = lines.groupBy("dish_id", "category", "day").agg(*(F.sum(c).alias(c) for c in sums))
    priced = with_price_in_force(days, read_table(spark, base_dir, "dish_prices"))
    total = priced.withColumn("month", F.trunc("day", "month")).rollup("month", "category", "dish_id").agg(
        F.grouping_id().alias("id"), F.sum(F.coalesce(F.col("quantity") * F.col("price"), F.lit(0.0))).alias("revenue"), *(F.sum(c).alias(c) for c in sums))
    is_level = F.col("id")
    level = F.when(is_level == 0, "dish").when(is_level == 1, "category").when(is_level == 3, "month").otherwise("total")
    tickets = F.when(is_level == 0, F.col("dish")).when(is_level == 1, F.col("per_category")).otherwise(F.col("per_month"))
    return total.select(level.alias("level"), "month", "category", "dish_id", "quantity", "revenue", tickets.alias("tickets"))


def prices_during_sales_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Menu prices in force while a dish had weeks without sales, one row per gap and price."""
    by_week = Window.partitionBy("dish_id").orderBy("week_start")
    weeks = weekly_demand(spark, base_dir).select("dish_id", "week_start", F.lead("week_start").over(by_week).alias("next"))
    gaps = cut_lineage(weeks.where(F.datediff("next", "week_start") > 7).select(
        "dish_id", F.date_add("week_start", 7).alias("start"), F.date_sub("next", 1).alias("end")), "gaps")
    last_day = gaps.agg(F.max("end").alias("last_day"))  # a dish's last price has no end
    by_entry = Window.partitionBy("dish_id").orderBy("valid_from")
    entries = price_entries(read_table(spark, base_dir, "dish_prices")).withColumn("next", F.lead("valid_from").over(by_entry))
    entries = entries.join(F.broadcast(last_day), F.lit(True)).select(
        "dish_id", "price", F.col("valid_from").alias("from"), F.coalesce(F.date_sub("next", 1), "last_day").alias("to"))
    return overlap_join(gaps, entries, "dish_id").select(
        "dish_id", F.col("start").alias("gap_start"), F.col("end").alias("gap_end"),
        F.greatest("start", "from").alias("from_date"), F.least("end", "to").alias("to_date"), "price")


def ticket_sketches(lines: DataFrame) -> DataFrame:
    """(category, sale_date, sketch, lines): a mergeable summary of the distinct tickets of each category and day."""
    known = lines.where("sale_date is not null and category is not null")
    return known.groupBy("category", "sale_date").agg(F.hll_sketch_agg("sale_id", F.lit(SKETCH_BITS)).alias("sketch"), F.count("*").alias("lines"))


def category_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """About how many tickets of each year hold either of two categories, from stored daily summaries alone."""
    days = cut_lineage(ticket_sketches(_ticket_lines(SalesTables(spark, base_dir))), "ticket-sketches")
    years = days.groupBy(F.year("sale_date").alias("year"), "category").agg(F.hll_union_agg("sketch").alias("sketch"), F.sum("lines").alias("lines"))
    years = cut_lineage(years, "ticket-sketches")
    a, b = (years.select("year", *(F.col(c).alias(f"{c}_{side}") for c in ("category", "sketch", "lines"))) for side in "ab")
    return a.join(b, "year").where("category_a < category_b").select(
        "year", "category_a", "category_b", F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b")).alias("tickets"),
        (F.col("lines_a") + F.col("lines_b")).alias("lines"))


# Lines of active dishes with ticket and cleaned category, as SQL.
TICKET_LINES_SQL = f"""
SELECT si.sale_id, si.dish_id, t.sale_date, {QUANTITY_UNITS_SQL.replace('quantity', 'si.quantity')} AS quantity, lower(trim(d.category)) AS category
FROM sale_items si JOIN sale_tickets t ON si.sale_id = t.id JOIN dishes d ON si.dish_id = d.id WHERE d.is_active
"""

PRICE_ENTRIES_SQL = "SELECT dish_id, valid_from, arg_max(price, id) AS price FROM dish_prices WHERE isfinite(price) GROUP BY ALL"

SALES_TOTALS_SQL = f"""
WITH p AS ({PRICE_ENTRIES_SQL}),
l AS (SELECT l.*, CAST(date_trunc('month', sale_date) AS DATE) AS month, COALESCE(l.quantity * p.price, 0) AS value
      FROM ({TICKET_LINES_SQL}) l ASOF LEFT JOIN p ON l.dish_id = p.dish_id AND l.sale_date >= p.valid_from)
SELECT CASE GROUPING(month, category, dish_id) WHEN 0 THEN 'dish' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, category, dish_id, CAST(SUM(quantity) AS BIGINT) AS quantity, SUM(value) AS revenue, COUNT(DISTINCT sale_id) AS tickets
FROM l GROUP BY ROLLUP (month, category, dish_id)
"""

PRICES_DURING_SALES_GAPS_SQL = f"""
WITH w AS (SELECT dish_id, week_start, LEAD(week_start) OVER (PARTITION BY dish_id ORDER BY week_start) AS next FROM ({WEEKLY_DEMAND_SQL})),
g AS (SELECT dish_id, week_start + 7 AS gap_start, next - 1 AS gap_end FROM w WHERE next - week_start > 7),
p AS (SELECT *, LEAD(valid_from) OVER (PARTITION BY dish_id ORDER BY valid_from) AS next FROM ({PRICE_ENTRIES_SQL}))
SELECT dish_id, gap_start, gap_end, GREATEST(gap_start, valid_from) AS from_date, LEAST(gap_end, COALESCE(next - 1, gap_end)) AS to_date, price
FROM g JOIN p USING (dish_id) WHERE valid_from <= gap_end AND (next IS NULL OR next > gap_start)
"""
