"""Temporal holdout, target encoding and accuracy metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menucast.config import ForecastConfig


def holdout_weeks(n: int, cfg: ForecastConfig = ForecastConfig()) -> int:
    """Number of latest distinct weeks held out for testing, out of ``n``."""
    if n < 5:
        return max(1, round(n * cfg.test_ratio))
    k = max(cfg.min_test_weeks, round(n * cfg.test_ratio))
    if k >= n:
        k = max(1, n // 3)
    return k


def split_cutoff(table: DataFrame, cfg: ForecastConfig = ForecastConfig()):
    """First test week of one common cutoff for all dishes, or None for an empty table.

    Only the distinct weeks are examined (their number is bounded by the calendar
    span), and only the count and the cutoff date reach the driver.
    """
    weeks = table.select("week_start").distinct()
    n = weeks.count()
    if n == 0:
        return None
    k = holdout_weeks(n, cfg)
    return weeks.orderBy(F.desc("week_start")).limit(k).agg(F.min("week_start").alias("c")).first()["c"]


def label_split(table: DataFrame, cutoff) -> DataFrame:
    is_test = F.col("week_start") >= F.lit(cutoff)
    return table.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def split_summary(table: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """One row per distinct week: its split and the number of training-table rows in it."""
    cutoff = split_cutoff(table, cfg)
    counts = table.groupBy("week_start").agg(F.count(F.lit(1)).alias("row_count"))
    if cutoff is None:
        return counts.withColumn("split", F.lit(None).cast("string")).select("week_start", "split", "row_count")
    return label_split(counts, cutoff).select("week_start", "split", "row_count")


def target_encoding(train: DataFrame) -> tuple[DataFrame, float | None]:
    """Mean training ``y`` per dish, and the overall training mean used for unseen dishes."""
    per_dish = train.groupBy("dish_id").agg(F.avg("y").alias("dish_id_te"))
    overall = train.agg(F.avg("y").alias("m")).first()["m"]
    return per_dish, overall


def apply_target_encoding(df: DataFrame, per_dish: DataFrame, overall) -> DataFrame:
    fallback = F.lit(overall).cast("double")
    return df.join(per_dish, "dish_id", "left").withColumn(
        "dish_id_te", F.coalesce(F.col("dish_id_te"), fallback)
    )


def target_encode_report(table: DataFrame, cutoff) -> DataFrame:
    """One row per dish in either split: whether it has training rows and its encoding."""
    labelled = label_split(table, cutoff)
    train = labelled.where(F.col("split") == "train")
    per_dish, overall = target_encoding(train)
    dishes = labelled.groupBy("dish_id").agg(F.max(F.col("split") == "train").alias("in_train"))
    return apply_target_encoding(dishes, per_dish, overall).select("dish_id", "in_train", "dish_id_te")


def rmse(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """One row: root of the mean squared error over all rows."""
    err = F.col(y) - F.col(p)
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def mape_positive(scored: DataFrame, y: str = "y", p: str = "p",
                  cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """One row: ``100 * mean(|y - p| / (y + eps))`` over rows with ``y > 0``; NULL when there are none."""
    pos = F.col(y) > 0
    ratio = F.when(pos, F.abs(F.col(y) - F.col(p)) / (F.col(y) + F.lit(cfg.mape_eps)))
    return scored.agg((F.avg(ratio) * 100.0).alias("mape_pos"))


def positive_metrics(scored: DataFrame, y: str = "y", p: str = "p",
                     cfg: ForecastConfig = ForecastConfig(), by: tuple[str, ...] = ()) -> DataFrame:
    """One row (per ``by``) of accuracy metrics over rows with ``y > 0``; all four NULL with fewer than two such rows.

    R^2 is ``1 - SSE / SST`` with SST from the population variance; when every
    positive ``y`` is equal it is 1 for a perfect fit and 0 otherwise.
    """
    yc, pc = F.col(y), F.col(p)
    pos = yc > 0
    err = F.when(pos, yc - pc)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(pos).alias("n_pos"),
        F.avg(F.abs(err)).alias("_mae"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err) / (yc + F.lit(cfg.mape_eps))).alias("_mape"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.when(pos, yc)).alias("_var"),
    )
    defined = F.col("n_pos") >= 2
    sst = F.col("_var") * F.col("n_pos")
    r2 = (
        F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst)
        .when(F.col("_sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(
        *by,
        F.col("n_total").cast("long").alias("n_total"),
        F.col("n_pos").cast("long").alias("n_pos"),
        F.when(defined, F.col("_mae")).alias("mae_pos"),
        F.when(defined, F.sqrt("_mse")).alias("rmse_pos"),
        F.when(defined, F.col("_mape") * 100.0).alias("mape_pos"),
        F.when(defined, r2).alias("r2_pos"),
    )


def clamp_score(c: Column) -> Column:
    """A model score as a demand: NaN, NULL and negatives read as 0."""
    return F.greatest(F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
