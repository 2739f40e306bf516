"""Model features: calendar and cyclic week, demand lags and rolling statistics.

All lag and rolling features share one window specification, so Spark plans
them as a single exchange on ``dish_id``, one sort and one Window operator.
Offsets count observed weekly rows, not calendar weeks: weeks without sales
have no row and are skipped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menucast.config import ForecastConfig
from menucast.functions.columns import whole_weeks_between
from menucast.operators.weekly import WEEKLY_DATASET_COLUMNS, dish_window


def lag_columns(cfg: ForecastConfig = ForecastConfig()) -> list[str]:
    return [f"y_lag_{k}" for k in cfg.lags]


def roll_columns(cfg: ForecastConfig = ForecastConfig()) -> list[str]:
    out = []
    for n in cfg.roll_windows:
        out += [f"y_roll_mean_{n}", f"y_roll_std_{n}"]
    return out


CALENDAR_COLUMNS = ["weekofyear", "month", "year", "week_idx", "week_sin", "week_cos"]


def cyclic(weekofyear: Column) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi) * weekofyear / F.lit(52.0)
    return F.sin(angle), F.cos(angle)


def calendar_columns(week: Column, origin: Column) -> dict[str, Column]:
    """ISO week number with the calendar month and year of the Monday, week index and cyclic encoding."""
    woy = F.weekofyear(week)
    s, c = cyclic(woy)
    return {
        "weekofyear": woy.cast("int"),
        "month": F.month(week).cast("int"),
        "year": F.year(week).cast("int"),
        "week_idx": whole_weeks_between(origin, week),
        "week_sin": s,
        "week_cos": c,
    }


def add_calendar(df: DataFrame, origin) -> DataFrame:
    """Calendar columns, with ``week_idx`` counted from the date ``origin``."""
    origin_col = origin if isinstance(origin, Column) else F.lit(origin).cast("date")
    return df.withColumns(calendar_columns(F.col("week_start"), origin_col))


def lag_exprs(cfg: ForecastConfig = ForecastConfig()) -> dict[str, Column]:
    w = dish_window()
    return {f"y_lag_{k}": F.lag("y", k).over(w) for k in cfg.lags}


def roll_exprs(cfg: ForecastConfig = ForecastConfig()) -> dict[str, Column]:
    """Mean and sample standard deviation of the previous n rows, NULL unless all n exist."""
    out = {}
    for n in cfg.roll_windows:
        frame = dish_window().rowsBetween(-n, -1)
        full = F.count("y").over(frame) == n
        out[f"y_roll_mean_{n}"] = F.when(full, F.avg("y").over(frame))
        out[f"y_roll_std_{n}"] = F.when(full, F.stddev_samp("y").over(frame))
    return out


def add_lags_and_rolls(df: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    return df.withColumns({**lag_exprs(cfg), **roll_exprs(cfg)})


TRAINING_COLUMNS = (
    WEEKLY_DATASET_COLUMNS
    + CALENDAR_COLUMNS
    + lag_columns()
    + roll_columns()
)


def training_table(weekly_ds: DataFrame, origin, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Weekly dataset plus calendar, lag and rolling features, keeping rows with full history.

    ``origin`` is the earliest ``week_start`` of the whole weekly dataset. A row is
    kept when its dish has at least ``history_rows`` earlier rows.
    """
    base = weekly_ds.withColumns({
        "y": F.coalesce(F.col("y"), F.lit(0.0)),
        "seasonal_factor_weekly": F.coalesce(F.col("seasonal_factor_weekly"), F.lit(1.0)),
    })
    featured = add_lags_and_rolls(add_calendar(base, origin), cfg).withColumn(
        "_row", F.row_number().over(dish_window())
    )
    return featured.where(F.col("_row") > cfg.history_rows).select(*TRAINING_COLUMNS)


def coverage(weekly_ds: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Per dish: weekly rows, rows it gives the training table, first and last week, first training week."""
    row = F.row_number().over(dish_window())
    ranked = weekly_ds.select("dish_id", "week_start", row.alias("_row"))
    need = cfg.history_rows + 1
    return ranked.groupBy("dish_id").agg(
        F.count(F.lit(1)).alias("weekly_rows"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.min(F.when(F.col("_row") == need, F.col("week_start"))).alias("first_training_week"),
    ).select(
        "dish_id",
        "weekly_rows",
        F.greatest(F.col("weekly_rows") - cfg.history_rows, F.lit(0)).cast("long").alias("training_rows"),
        "first_week",
        "last_week",
        "first_training_week",
    )
