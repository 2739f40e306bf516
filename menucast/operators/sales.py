"""Sales-side operators: active dishes, the joined sales fact, weekly demand and history.

Sale lines are the largest input. Each operator filters lines against the
(small) active-dish dimension first, joins the ticket table on ``sale_id`` with
one shuffle, and aggregates by ``(dish_id, week_start)`` with partial
aggregation before the shuffle, so a very popular dish collapses to one row per
task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menucast.functions.columns import nan_to_null, number_or_null, quantity_units, week_start
from menucast.operators.common import bounded_broadcast

def active_dishes(dishes: DataFrame) -> DataFrame:
    """Dishes on sale now; a NULL flag counts as not active."""
    return dishes.where(F.col("is_active") == F.lit(True))


def parse_quantities(items: DataFrame) -> DataFrame:
    """Every sale line with its quantity read as whole units and a flag for readable text."""
    value = number_or_null("quantity")
    return items.select(
        "id",
        "quantity",
        quantity_units("quantity").alias("quantity_value"),
        value.isNotNull().alias("valid"),
    )


def _dish_dimension(dishes: DataFrame, require_labels: bool) -> DataFrame:
    dims = active_dishes(dishes)
    if require_labels:
        dims = dims.where(F.col("name").isNotNull() & F.col("category").isNotNull())
    return dims.select(
        F.col("id").alias("dish_id"),
        F.col("name").alias("dish_name"),
        F.col("category").alias("dish_category"),
        nan_to_null("price").alias("dish_price"),
    )


def in_period(tickets: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Tickets with a sale date between two dates, both inclusive; None leaves a side open."""
    if start_date is not None:
        tickets = tickets.where(F.col("sale_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        tickets = tickets.where(F.col("sale_date") <= F.lit(end_date).cast("date"))
    return tickets


def sales_fact(items: DataFrame, tickets: DataFrame, dishes: DataFrame,
               start_date=None, end_date=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Sale lines joined to their ticket and active dish, optionally bounded by sale date (inclusive).

    ``by`` names further columns to keep, such as sale_id.
    """
    dims = bounded_broadcast(_dish_dimension(dishes, require_labels=False))
    t = tickets.select(
        F.col("id").alias("sale_id"), "sale_date", "day_of_week", "is_weekend", "is_holiday", "weather"
    )
    t = in_period(t, start_date, end_date)
    lines = items.select("sale_id", "dish_id", quantity_units("quantity").alias("quantity"))
    return (
        lines.join(dims, "dish_id")
        .join(t, "sale_id")
        .select(
            "dish_id", "dish_name", "dish_category", "dish_price", "sale_date", "day_of_week",
            "is_weekend", "is_holiday", "weather", "quantity", *by,
        )
    )


def _weekly(items: DataFrame, tickets: DataFrame, dishes: DataFrame, line_value, empty_week,
            by: tuple[str, ...] = ()) -> DataFrame:
    """Shared rollup: lines of labelled active dishes, by dish and Monday week.

    The per-line value is projected before the joins, so only a number (not the
    raw quantity text) travels with each line into the ticket join.
    """
    dims = bounded_broadcast(_dish_dimension(dishes, require_labels=True))
    lines = items.join(dims.select("dish_id"), "dish_id", "left_semi").select(
        "sale_id", "dish_id", line_value.alias("_v")
    )
    weeks = tickets.where(F.col("sale_date").isNotNull()).select(
        F.col("id").alias("sale_id"), week_start("sale_date").alias("week_start"), *by
    )
    per_week = (
        lines.join(weeks, "sale_id")
        .groupBy("dish_id", "week_start", *by)
        .agg(F.coalesce(F.sum("_v"), empty_week).alias("y"))
    )
    # The dish price is fixed per dish, so its mean over a week's lines is the price itself.
    return per_week.join(dims, "dish_id").select(
        "dish_id", "dish_name", "dish_category", "week_start",
        F.col("y").cast("double").alias("y"), F.col("dish_price").alias("price"), *by,
    )


def weekly_demand(items: DataFrame, tickets: DataFrame, dishes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Units sold per active dish and Monday week (and ticket columns ``by``); quantities truncated to whole units."""
    return _weekly(items, tickets, dishes, quantity_units("quantity"), F.lit(0).cast("long"), by)


def dish_history(items: DataFrame, tickets: DataFrame, dishes: DataFrame, dish_id: str | None = None) -> DataFrame:
    """Weekly history as forecasting reads it: exact (untruncated) quantities, unreadable ones skipped."""
    if dish_id is not None:
        items = items.where(F.col("dish_id") == F.lit(dish_id))
        dishes = dishes.where(F.col("id") == F.lit(dish_id))
    return _weekly(items, tickets, dishes, number_or_null("quantity"), F.lit(0.0))


def classify_sale_lines(items: DataFrame, tickets: DataFrame, dishes: DataFrame) -> DataFrame:
    """Every sale line with the first failed check (or NULL when it passes) and its parsed units.

    Checks, in order: the ticket exists, the dish exists, the ticket has a sale
    date, the quantity is a finite number. Inactive dishes and zero or negative
    quantities pass.
    """
    known = bounded_broadcast(dishes.select(F.col("id").alias("dish_id"), F.lit(True).alias("_dish_known")))
    t = tickets.select(F.col("id").alias("sale_id"), F.lit(True).alias("_ticket_known"), "sale_date")
    joined = items.join(known, "dish_id", "left").join(t, "sale_id", "left")
    value = number_or_null("quantity")
    reason = (
        F.when(F.col("_ticket_known").isNull(), F.lit("orphan_sale"))
        .when(F.col("_dish_known").isNull(), F.lit("orphan_dish"))
        .when(F.col("sale_date").isNull(), F.lit("null_sale_date"))
        .when(value.isNull(), F.lit("bad_quantity"))
    )
    return joined.select(
        "id", "sale_id", "dish_id", "quantity", "sale_date",
        F.coalesce(value.try_cast("long"), F.lit(0).cast("long")).alias("quantity_value"),
        reason.alias("reason"),
    )


QUARANTINE_COLUMNS = ["id", "sale_id", "dish_id", "quantity", "reason"]
CLEAN_LINE_COLUMNS = ["id", "sale_id", "dish_id", "quantity", "quantity_value", "sale_date"]


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def clean_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*CLEAN_LINE_COLUMNS)
