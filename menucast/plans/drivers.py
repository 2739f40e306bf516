"""Which inputs the demand model relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.config import TrainConfig
from menucast.operators import evaluation as ev
from menucast.plans.features import WeeklyData
from menucast.plans.training import TrainingRun, fit_on
from menucast.session import cut_lineage

#: Rows among which values change places; larger tables are dealt into groups of about this size at random.
GROUP_ROWS = 100_000


def with_another_row(rows: DataFrame, columns: list[str], key: list[str], seed: int = 42) -> DataFrame:
    """``rows`` with a struct ``other``: the ``columns`` of another row, drawn at random, each row's being used once."""
    groups = rows.count() // GROUP_ROWS + 1
    drawn = rows.withColumn("_order", F.xxhash64(*key, F.lit(seed)))
    by = Window.partitionBy(F.pmod(F.xxhash64("_order"), F.lit(groups))).orderBy("_order", *key)
    values = F.struct(*columns)
    first = F.first(values).over(by.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return drawn.withColumn("other", F.coalesce(F.lead(values).over(by), first)).drop("_order")


def driver_report(run: TrainingRun, rows: DataFrame, inputs: list[str], seed: int = 42) -> DataFrame:
    """How much the holdout error of ``run`` grows when the values of one input change places among ``rows``.

    All inputs are scored in one pass: each row appears once for every input, with that one exchanged.
    """
    key = ["dish_id", "week_start"]
    before = run.holdout.select(*key, F.col("prediction").alias("before"))
    paired = cut_lineage(with_another_row(rows, inputs, key, seed).join(before, key), "driver-rows")
    exchanged = paired.withColumn("input_name", F.explode(F.array(*map(F.lit, inputs)))).select(
        "input_name", "y", "before", *(F.when(F.col("input_name") == c, F.col(f"other.{c}")).otherwise(F.col(c)).alias(c) for c in inputs))
    error = lambda p: F.pow(F.col("y") - F.col(p), 2)
    # differences of equal scores are exactly 0, in whatever order they are summed
    growth = run.model.transform(exchanged).groupBy("input_name").agg(
        F.avg(F.when(F.col("y") > 0, error("prediction") - error("before"))).alias("growth"))
    shuffled = F.when(F.col("growth") == 0, F.col("rmse_pos")).otherwise(F.sqrt(F.greatest(F.pow("rmse_pos", F.lit(2)) + F.col("growth"), F.lit(0.0))))
    return growth.join(F.broadcast(run.metrics.select("n_total", "rmse_pos")), F.lit(True)).withColumn(
        "shuffled_rmse_pos", F.when(F.col("rmse_pos").isNotNull(), shuffled)).select(
        "input_name", "n_total", "rmse_pos", "shuffled_rmse_pos", (F.col("shuffled_rmse_pos") - F.col("rmse_pos")).alias("increase"))


def forecast_drivers(spark: SparkSession, base_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """Fit the demand model, then report for each input how much the holdout error grows without its information."""
    train, test = WeeklyData(spark, base_dir).split()
    run = fit_on(train, test, config or TrainConfig.for_session(spark))
    rows = ev.apply_target_encoding(test, *ev.target_encoding(train))
    return driver_report(run, rows, [c for c in rows.columns if c not in ("y", "week_start")])
