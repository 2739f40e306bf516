"""Forecasts tested on the past: accuracy from every holdout week, and ranges learned from past errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.config import ForecastConfig, TrainConfig
from menucast.operators import evaluation as ev
from menucast.operators import forecast as fc
from menucast.operators import sales as sales_ops
from menucast.operators import weekly as wk
from menucast.plans.features import WeeklyData
from menucast.plans.forecasting import check_horizon, model_points, served_value
from menucast.plans.training import fit_and_evaluate
from menucast.session import cut_lineage
from menucast.sources.tables import SalesTables, read_table

#: With fewer past errors of its own, a dish takes the errors of all dishes.
OWN_ERRORS = 10


class OriginBacktest:
    """Forecasts made at every holdout week by one model that was fitted on the weeks before them."""

    def __init__(self, spark: SparkSession, base_dir: str, h: int, config: TrainConfig, cfg: ForecastConfig = ForecastConfig()):
        wd = WeeklyData(spark, base_dir, cfg)
        self.model = fit_and_evaluate(wd, config).model
        weeks = wd.training.where(F.col("week_start") >= F.lit(wd.cutoff)).select("week_start").distinct()
        self.origins = [r.week_start for r in weeks.orderBy("week_start").collect()]  # as many as the holdout has weeks
        t = SalesTables(spark, base_dir)
        self.factors = fc.factor_map(wk.stored_factor_lookup(spark, read_table(spark, base_dir, "seasonal_factors")))
        self.history = cut_lineage(sales_ops.dish_history(t.items, t.tickets, t.dishes), "history")
        states = fc.states_before(self.history, self.origins, cfg)
        points = model_points(self.model, cut_lineage(states, "origin-states"), self.factors, h, cfg, keys=("origin",))
        #: Forecasts whose dish and week have observed demand ``y``.
        self.counted = cut_lineage(points.join(wd.weekly.select("dish_id", "week_start", "y"), ["dish_id", "week_start"]), "backtest")


def forecast_backtest_origins(spark: SparkSession, base_dir: str, h: int | None = None, config: TrainConfig | None = None) -> DataFrame:
    """Accuracy of the recursive model forecast by the week it was made in and its step.

    At each origin a dish is known by its earlier weeks only. Origins and steps
    without any observed demand have counts of 0 and no metrics.
    """
    cfg = ForecastConfig()
    h = check_horizon(h, cfg)
    test = OriginBacktest(spark, base_dir, h, config or TrainConfig.for_session(spark), cfg)
    metrics = ev.positive_metrics(test.counted, p="value", cfg=cfg, by=("origin", "step"))
    grid = spark.createDataFrame([(o, s) for o in test.origins for s in range(1, h + 1)], "origin date, step int")
    return grid.join(metrics, ["origin", "step"], "left").fillna(0, ["n_total", "n_pos"])


def error_bounds(errors: DataFrame) -> DataFrame:
    """Per step: the number of errors and those at ranks ceil(0.1 n) and ceil(0.9 n), exactly.

    Equal errors are counted first. The distinct ones are dealt to tasks by value,
    so a rank is a count within one task plus the counts of the tasks before it.
    """
    counts = errors.groupBy("step", "error").agg(F.count(F.lit(1)).alias("n"))
    placed = cut_lineage(counts.repartitionByRange("step", "error").withColumn("part", F.spark_partition_id()), "errors")
    parts = placed.groupBy("step", "part").agg(F.sum("n").alias("size"))
    ahead = parts.select(
        "step", "part", F.sum("size").over(Window.partitionBy("step")).alias("n_errors"),
        (F.sum("size").over(Window.partitionBy("step").orderBy("part")) - F.col("size")).alias("ahead"))
    upto = F.col("ahead") + F.sum("n").over(Window.partitionBy("step", "part").orderBy("error"))
    ranked = placed.join(F.broadcast(ahead), ["step", "part"]).withColumn("upto", upto)
    return ranked.groupBy("step").agg(
        F.first("n_errors").alias("n_errors"),
        F.min(F.when(F.col("upto") * 10 >= F.col("n_errors"), F.col("error"))).alias("low_error"),
        F.min(F.when(F.col("upto") * 10 >= F.col("n_errors") * 9, F.col("error"))).alias("high_error"),
    )


def add_ranges(forecasts: DataFrame, errors: DataFrame) -> DataFrame:
    """Add ``low``, ``high`` and ``n_errors`` to forecasts (dish_id, step, predicted_demand) from past errors.

    A dish has at most one error per step and origin, so its own ones fit an array.
    """
    own = errors.groupBy("dish_id", "step").agg(F.array_sort(F.collect_list("error")).alias("own")).where(F.size("own") >= OWN_ERRORS)
    n = F.size("own")
    own = own.select(
        "dish_id", "step", n.cast("long").alias("own_n"),
        F.element_at("own", F.ceil(n / 10).cast("int")).alias("own_low"),
        F.element_at("own", F.ceil(n * 9 / 10).cast("int")).alias("own_high"))
    joined = forecasts.join(own, ["dish_id", "step"], "left").join(F.broadcast(error_bounds(errors)), "step", "left")

    def bound(mine: str, shared: str):
        value = F.col("predicted_demand") + F.coalesce(mine, shared)
        return F.when(value.isNotNull(), F.greatest(value, F.lit(0.0)))

    return joined.select(
        "dish_id", "step", "week_start", "predicted_demand",
        bound("own_low", "low_error").alias("low"), bound("own_high", "high_error").alias("high"),
        F.coalesce("own_n", "n_errors", F.lit(0)).cast("long").alias("n_errors"))


def forecast_ranges(spark: SparkSession, base_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """Four-week forecast of every dish with a range that held 80% of past demand at the same step."""
    cfg = ForecastConfig()
    h = cfg.default_horizon
    test = OriginBacktest(spark, base_dir, h, config or TrainConfig.for_session(spark), cfg)
    state = cut_lineage(fc.series_state(test.history, cfg), "series-state")
    points = model_points(test.model, state, test.factors, h, cfg)
    forecasts = points.select("dish_id", "step", "week_start", served_value("value").alias("predicted_demand"))
    return add_ranges(forecasts, test.counted.select("dish_id", "step", (F.col("y") - F.col("value")).alias("error")))
