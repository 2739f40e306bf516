"""Sales jobs: each reads the raw tables under a base path and returns one result frame.

The SQL constants beside them state the same results in plain SQL over the raw
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menucast.operators import sales as ops
from menucast.session import new_work_folder
from menucast.sources.tables import SalesTables, read_table

# Parsed units of a raw quantity text, as SQL (DuckDB dialect), shared by the SQL below.
QUANTITY_UNITS_SQL = r"""
CASE WHEN regexp_matches(trim(quantity), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
      AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE))
     THEN CAST(trunc(TRY_CAST(trim(quantity) AS DOUBLE)) AS BIGINT) ELSE 0 END
"""

QUANTITY_NUMBER_SQL = r"""
CASE WHEN regexp_matches(trim(quantity), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
      AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE))
     THEN TRY_CAST(trim(quantity) AS DOUBLE) END
"""

ACTIVE_DISHES_SQL = "SELECT id, name, category, price, is_active FROM dishes WHERE is_active"

PARSE_QUANTITIES_SQL = f"""
SELECT id, quantity, {QUANTITY_UNITS_SQL} AS quantity_value,
       ({QUANTITY_NUMBER_SQL}) IS NOT NULL AS valid
FROM sale_items
"""

SALES_FACT_SQL = f"""
SELECT si.dish_id, d.name AS dish_name, d.category AS dish_category,
       CASE WHEN isnan(d.price) THEN NULL ELSE d.price END AS dish_price,
       t.sale_date, t.day_of_week, t.is_weekend, t.is_holiday, t.weather,
       {QUANTITY_UNITS_SQL.replace('quantity', 'si.quantity')} AS quantity
FROM sale_items si
JOIN sale_tickets t ON si.sale_id = t.id
JOIN dishes d ON si.dish_id = d.id
WHERE d.is_active
"""

WEEKLY_DEMAND_SQL = f"""
SELECT si.dish_id, d.name AS dish_name, d.category AS dish_category,
       CAST(date_trunc('week', t.sale_date) AS DATE) AS week_start,
       CAST(SUM({QUANTITY_UNITS_SQL.replace('quantity', 'si.quantity')}) AS DOUBLE) AS y,
       AVG(CASE WHEN isnan(d.price) THEN NULL ELSE d.price END) AS price
FROM sale_items si
JOIN sale_tickets t ON si.sale_id = t.id
JOIN dishes d ON si.dish_id = d.id
WHERE d.is_active AND t.sale_date IS NOT NULL AND d.name IS NOT NULL AND d.category IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

DISH_HISTORY_SQL = f"""
SELECT si.dish_id, d.name AS dish_name, d.category AS dish_category,
       CAST(date_trunc('week', t.sale_date) AS DATE) AS week_start,
       COALESCE(SUM({QUANTITY_NUMBER_SQL.replace('quantity', 'si.quantity')}), 0.0) AS y,
       AVG(CASE WHEN isnan(d.price) THEN NULL ELSE d.price END) AS price
FROM sale_items si
JOIN sale_tickets t ON si.sale_id = t.id
JOIN dishes d ON si.dish_id = d.id
WHERE d.is_active AND t.sale_date IS NOT NULL AND d.name IS NOT NULL AND d.category IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

QUARANTINE_SALE_LINES_SQL = f"""
SELECT si.id, si.sale_id, si.dish_id, si.quantity,
       CASE WHEN NOT EXISTS (SELECT 1 FROM sale_tickets t WHERE t.id = si.sale_id) THEN 'orphan_sale'
            WHEN NOT EXISTS (SELECT 1 FROM dishes d WHERE d.id = si.dish_id) THEN 'orphan_dish'
            WHEN (SELECT t.sale_date FROM sale_tickets t WHERE t.id = si.sale_id) IS NULL THEN 'null_sale_date'
            WHEN ({QUANTITY_NUMBER_SQL.replace('quantity', 'si.quantity')}) IS NULL THEN 'bad_quantity'
       END AS reason
FROM sale_items si
WHERE reason IS NOT NULL
"""


def active_dishes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dishes currently on sale (flag true; false and NULL excluded), all columns unchanged."""
    return ops.active_dishes(read_table(spark, base_dir, "dishes"))


def parse_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale line's raw quantity text with its whole-unit value and a readability flag."""
    return ops.parse_quantities(read_table(spark, base_dir, "sale_items"))


def sales_fact(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Sale lines of active dishes joined to tickets and dishes, optionally date-bounded."""
    t = SalesTables(spark, base_dir)
    return ops.sales_fact(t.items, t.tickets, t.dishes, start_date, end_date)


def weekly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold per active dish per Monday-starting week, with the dish's price."""
    t = SalesTables(spark, base_dir)
    return ops.weekly_demand(t.items, t.tickets, t.dishes)


def dish_history(spark: SparkSession, base_dir: str, dish_id: str | None = None) -> DataFrame:
    """Weekly history of active dishes as forecasting reads it (no truncation or imputation)."""
    t = SalesTables(spark, base_dir)
    return ops.dish_history(t.items, t.tickets, t.dishes, dish_id)


def quarantine_sale_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw sale lines, write them with their first failed check, and return the failures as stored.

    ``<out_dir>/sale_lines`` is written once, in a partition for each failed check and
    one for lines that pass, so a reader of either kind skips the other's files.
    """
    out_dir = out_dir or new_work_folder(spark, "quarantine")
    t = SalesTables(spark, base_dir)
    ops.classify_sale_lines(t.items, t.tickets, t.dishes).write.partitionBy("reason").parquet(f"{out_dir}/sale_lines")
    return ops.quarantined(_checked_lines(spark, base_dir, out_dir))


def clean_sale_lines(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The lines that passed all checks of ``quarantine_sale_lines``, with their parsed units and sale date."""
    return ops.clean_lines(_checked_lines(spark, base_dir, out_dir))


def _checked_lines(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    t = SalesTables(spark, base_dir)
    stored = ops.classify_sale_lines(t.items, t.tickets, t.dishes).schema  # no file may tell it if there are no lines
    return spark.read.schema(stored).parquet(f"{out_dir}/sale_lines")
