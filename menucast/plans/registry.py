"""Registry and read-back jobs: active model, requests, run logs, imports, stored forecasts."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.config import TrainConfig
from menucast.operators import registry as reg
from menucast.operators.common import bounded_broadcast
from menucast.operators.model import DemandModel
from menucast.plans.demand import WEEKLY_DEMAND_SQL, weekly_demand
from menucast.session import cut_lineage, new_work_folder
from menucast.sources.tables import read_table


def active_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model forecasts use: active, latest trained (NULL lowest), smallest id on ties."""
    return reg.active_model(read_table(spark, base_dir, "ml_models"))


def show_active_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry record of the active model, metrics as doubles; no rows when none is active."""
    return reg.active_model_record(read_table(spark, base_dir, "ml_models"))


def resolve_creator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requester of every train request resolved to a user id (UUIDs kept as given)."""
    requests = read_table(spark, base_dir, "job_requests").where(F.col("kind") == "train")
    resolved = reg.resolve_creator(requests, read_table(spark, base_dir, "app_users"))
    return resolved.select("request_id", "created_by", "creator")


def validate_job_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every queued request validated, with defaults applied and train requesters resolved."""
    return reg.validate_requests(
        read_table(spark, base_dir, "job_requests"), read_table(spark, base_dir, "app_users")
    )


def training_history_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model id of the training log: runs, successes, failures, last run end, registry membership."""
    return reg.history_summary(
        read_table(spark, base_dir, "model_training_history"), read_table(spark, base_dir, "ml_models")
    )


def model_registry_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered model: version consistent with training time, logged success, active flag."""
    return reg.registry_audit(
        read_table(spark, base_dir, "ml_models"), read_table(spark, base_dir, "model_training_history")
    )


def _describe_run(m: DataFrame, h: DataFrame) -> DataFrame:
    mm = m.select(
        F.col("id").alias("model_id"), "model_type", "is_active", "mae", "rmse", "r2", "created_by",
    )
    hh = h.select(
        F.col("model_id"), F.col("id").alias("history_id"), "status", "r2before", "r2after",
        "data_points_used", "error_message",
    )
    return mm.join(hh, "model_id").select(
        "model_id", "history_id", "model_type", "is_active", "mae", "rmse", "r2", "created_by", "status",
        "r2before", "r2after", "data_points_used", "error_message",
    )


# ---------------------------------------------------------------- stored forecasts


def serve_latest(predictions: DataFrame, dishes: DataFrame, ml_models: DataFrame) -> DataFrame:
    chosen = reg.active_model(ml_models).select(F.col("model_id"))
    names = bounded_broadcast(dishes.select(F.col("id").alias("dish_id"), F.col("name").alias("dish_name")))
    rows = predictions.join(F.broadcast(chosen), "model_id", "left_semi").join(names, "dish_id")
    return rows.orderBy("predicted_date", "dish_name").select(
        "dish_id",
        "dish_name",
        F.date_format("predicted_date", "yyyy-MM-dd").alias("week_start"),
        F.col("predicted_quantity").cast("double").alias("predicted_demand"),
        F.coalesce(F.col("confidence_level").cast("decimal(5,2)").cast("string"), F.lit("0.80")).alias("confidence"),
    )


def serve_latest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored forecasts of the active model with current dish names, ordered by date then name."""
    return serve_latest(
        read_table(spark, base_dir, "predictions"),
        read_table(spark, base_dir, "dishes"),
        read_table(spark, base_dir, "ml_models"),
    )


def dedupe_stored_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored forecast per model, dish and date: the latest saved copy (smallest id on ties).

    Written as an aggregate (``min_by`` over (newest first, id)), so even a key
    saved over and over is reduced inside each task before the shuffle.
    """
    p = read_table(spark, base_dir, "predictions")
    keys = ["model_id", "dish_id", "predicted_date"]
    order = F.struct((-F.unix_micros("created_at")).alias("_newest_first"), F.col("id").alias("_id"))
    row = F.struct(*[F.col(c) for c in p.columns])
    picked = p.groupBy(*keys).agg(F.min_by(row, order).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in p.columns])


def _with_actuals(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    actual = weekly_demand(spark, base_dir).select(
        "dish_id", F.col("week_start").alias("predicted_date"), F.col("y").alias("actual")
    )
    p = read_table(spark, base_dir, "predictions").select(
        "model_id", "dish_id", "predicted_date", "predicted_quantity"
    )
    return p.join(actual, ["dish_id", "predicted_date"], how).withColumn(
        "error", F.col("predicted_quantity") - F.col("actual")
    )


def forecast_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored forecast whose dish and week have observed demand, with its error."""
    return _with_actuals(spark, base_dir, "inner").select(
        "model_id", "dish_id", "predicted_date", "predicted_quantity", "actual", "error"
    )


def forecast_accuracy_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: stored forecasts, those with observed demand, mean absolute error and bias."""
    rows = _with_actuals(spark, base_dir, "left")
    return rows.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("stored"),
        F.count("actual").alias("matched"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"),
    )


# ---------------------------------------------------------------- SQL statements of the same results

ACTIVE_MODEL_SQL = """
SELECT id AS model_id, trained_at FROM ml_models WHERE is_active
ORDER BY trained_at DESC NULLS LAST, id ASC LIMIT 1
"""

SHOW_ACTIVE_MODEL_SQL = f"""
SELECT m.id, m.model_name, m.model_type, m.version, CAST(m.mae AS DOUBLE) AS mae, CAST(m.rmse AS DOUBLE) AS rmse,
       CAST(m.r2 AS DOUBLE) AS r2, m.trained_at, m.created_at
FROM ml_models m JOIN ({ACTIVE_MODEL_SQL}) a ON m.id = a.model_id
"""

_UUID_RE = (
    r"^(urn:uuid:)?(\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}"
    r"|([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}))$"
)

_CREATOR_SQL = f"""
CASE WHEN r.created_by IS NULL OR r.created_by = '' THEN NULL
     WHEN regexp_matches(r.created_by, '{_UUID_RE.replace("urn:uuid:", "[uU][rR][nN]:[uU][uU][iI][dD]:")}')
       THEN r.created_by
     ELSE (SELECT MIN(u.id) FROM app_users u WHERE u.username = r.created_by) END
"""

RESOLVE_CREATOR_SQL = f"""
SELECT r.request_id, r.created_by, {_CREATOR_SQL} AS creator FROM job_requests r WHERE r.kind = 'train'
"""

VALIDATE_JOB_REQUESTS_SQL = f"""
WITH b AS (
  SELECT r.*, CASE WHEN kind IN ('predict_all', 'predict_one') THEN COALESCE(weeks_ahead, 4) END AS weeks,
         CASE WHEN kind = 'predict_all' THEN COALESCE(save_to_db, TRUE)
              WHEN kind = 'predict_one' THEN COALESCE(save_to_db, FALSE) END AS save,
         CASE WHEN kind = 'train' THEN {_CREATOR_SQL} END AS creator
  FROM job_requests r)
SELECT request_id, kind,
       NOT (kind NOT IN ('train', 'predict_all', 'predict_one', 'latest', 'active_model')
            OR (kind = 'predict_one' AND dish_id IS NULL)
            OR (kind IN ('predict_all', 'predict_one') AND (weeks < 1 OR weeks > 52))) AS valid,
       CAST(weeks AS INTEGER) AS weeks, save, creator
FROM b
"""

TRAINING_HISTORY_SUMMARY_SQL = """
SELECT h.model_id, COUNT(*) AS runs, COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       COUNT(*) - COUNT(*) FILTER (WHERE status = 'SUCCESS') AS failures,
       MAX(training_end) AS last_end, MAX(data_points_used) AS max_points,
       COALESCE(h.model_id IN (SELECT id FROM ml_models), FALSE) AS in_registry
FROM model_training_history h GROUP BY h.model_id
"""

MODEL_REGISTRY_AUDIT_SQL = """
SELECT m.id,
       COALESCE(m.version = 'v' || strftime(m.trained_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S'), FALSE) AS version_ok,
       EXISTS (SELECT 1 FROM model_training_history h WHERE h.model_id = m.id AND h.status = 'SUCCESS')
         AS has_success_run,
       m.is_active
FROM ml_models m
"""

SERVE_LATEST_PREDICTIONS_SQL = f"""
SELECT p.dish_id, d.name AS dish_name, strftime(p.predicted_date, '%Y-%m-%d') AS week_start,
       CAST(p.predicted_quantity AS DOUBLE) AS predicted_demand,
       COALESCE(CAST(p.confidence_level AS VARCHAR), '0.80') AS confidence
FROM predictions p JOIN dishes d ON p.dish_id = d.id
WHERE p.model_id IN (SELECT model_id FROM ({ACTIVE_MODEL_SQL}))
ORDER BY p.predicted_date, d.name
"""

DEDUPE_STORED_PREDICTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_id, dish_id, predicted_date ORDER BY created_at DESC, id ASC) AS rn
  FROM predictions) WHERE rn = 1
"""

FORECAST_VS_ACTUAL_SQL = f"""
SELECT p.model_id, p.dish_id, p.predicted_date, p.predicted_quantity, w.y AS actual,
       p.predicted_quantity - w.y AS error
FROM predictions p JOIN ({WEEKLY_DEMAND_SQL}) w ON p.dish_id = w.dish_id AND p.predicted_date = w.week_start
"""

FORECAST_ACCURACY_BY_MODEL_SQL = f"""
SELECT p.model_id, COUNT(*) AS stored, COUNT(w.y) AS matched,
       AVG(abs(p.predicted_quantity - w.y)) AS mae, AVG(p.predicted_quantity - w.y) AS bias
FROM predictions p LEFT JOIN ({WEEKLY_DEMAND_SQL}) w ON p.dish_id = w.dish_id AND p.predicted_date = w.week_start
GROUP BY p.model_id
"""
