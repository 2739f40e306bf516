"""Forecast jobs: series state, next-week features, recursive forecasts and their storage."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menucast.config import ForecastConfig, TrainConfig
from menucast.operators import forecast as fc
from menucast.operators import registry as reg
from menucast.operators import sales as sales_ops
from menucast.operators import weekly as wk
from menucast.operators.common import bounded_broadcast
from menucast.operators.evaluation import clamp_score
from menucast.operators.model import DemandModel
from menucast.plans.demand import DISH_HISTORY_SQL
from menucast.plans.features import WeeklyData
from menucast.plans.registry import import_manifests
from menucast.plans.training import fit_and_evaluate
from menucast.session import cut_lineage, new_work_folder
from menucast.sources.store import Store
from menucast.sources.tables import SalesTables, read_table

log = logging.getLogger(__name__)


def history_state(spark: SparkSession, base_dir: str, dish_id: str | None = None,
                  cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    t = SalesTables(spark, base_dir)
    history = sales_ops.dish_history(t.items, t.tickets, t.dishes, dish_id)
    return cut_lineage(fc.series_state(history, cfg), "series-state")


def series_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dish: first and last week, weeks, mean demand and the attributes of its last week."""
    return fc.state_summary(history_state(spark, base_dir))


def next_week_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model input row of every dish with history, for the week after its last week."""
    cfg = ForecastConfig()
    factors = fc.factor_map(wk.stored_factor_lookup(spark, read_table(spark, base_dir, "seasonal_factors")))
    feats = fc.next_week_features(history_state(spark, base_dir, cfg=cfg), factors, cfg)
    return feats.select(*fc.feature_output_columns(cfg))


def check_horizon(h: int | None, cfg: ForecastConfig) -> int:
    if h is None:
        return cfg.default_horizon
    if not 1 <= int(h) <= cfg.max_horizon:
        raise ValueError(f"weeks_ahead must be between 1 and {cfg.max_horizon}, got {h}")
    return int(h)


def recursive_forecast_formula(spark: SparkSession, base_dir: str, h: int = 4) -> DataFrame:
    """Recursive forecast of every dish with the fixed formula ``max(0, 0.5 * lag 1 + 0.5 * mean demand)``."""
    cfg = ForecastConfig()
    h = check_horizon(h, cfg)
    factors = fc.factor_map(wk.stored_factor_lookup(spark, read_table(spark, base_dir, "seasonal_factors")))
    out = fc.recursive_forecast(history_state(spark, base_dir, cfg=cfg), fc.formula_scorer, factors, h, cfg)
    return out.select("dish_id", "step", "week_start", "value")


def model_scorer(model: DemandModel, encoded: bool = False):
    """Scorer for the recursive forecast: the model's score with NaN or negatives read as 0.

    With ``encoded`` the feature rows already carry the encoded text columns.
    """
    def score(features: DataFrame) -> DataFrame:
        scored = model.score_encoded(features) if encoded else model.transform(features)
        return scored.withColumn("value", clamp_score(F.col("prediction")))
    return score


def model_points(model: DemandModel, state: DataFrame, factors, h: int, cfg: ForecastConfig = ForecastConfig(),
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """The model's recursive forecast from ``state``; ``keys`` tell several states of one dish apart."""
    # Dish attributes do not change across steps: encode the text columns once, before the loop.
    encoded = cut_lineage(model.spec.transform(state), "encoded-state")
    carry = tuple(model.spec.feature_columns())
    return fc.recursive_forecast(encoded, model_scorer(model, encoded=True), factors, h, cfg, carry=carry, keys=keys)


def served_value(value) -> Column:
    """Forecast demand as served: rounded half-even to 2 decimals."""
    return F.bround(value, 2)


def forecast_rows(points: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Forecast as served: demand rounded half-even to 2 decimals, week as text, constant confidence."""
    return points.select(
        "dish_id",
        "dish_name",
        F.date_format("week_start", "yyyy-MM-dd").alias("week_start"),
        served_value("value").alias("predicted_demand"),
        F.lit(cfg.confidence).alias("confidence"),
    )


def prediction_rows(points: DataFrame, model_id: str, created_at: datetime,
                    cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Stored forecast rows: quantity rounded half-even to 2 decimals, then to a whole unit."""
    return points.select(
        F.expr("uuid()").alias("id"),
        F.lit(cfg.confidence).cast(T.DecimalType(5, 2)).alias("confidence_level"),
        F.lit(created_at).alias("created_at"),
        F.col("week_start").alias("predicted_date"),
        F.bround(F.bround(F.col("value"), 2), 0).cast("long").alias("predicted_quantity"),
        F.lit(1.0).alias("seasonal_factor"),
        F.lit(1.0).alias("trend_factor"),
        F.lit("normal").alias("weather_factor"),
        F.lit(None).cast("string").alias("created_by"),
        "dish_id",
        F.lit(model_id).alias("model_id"),
    )


def save_forecast(store: Store, points: DataFrame, model_id: str, cfg: ForecastConfig = ForecastConfig()) -> bool:
    """Replace every stored forecast of ``model_id`` with ``points`` in one write; empty changes nothing."""
    if points.isEmpty():
        return False
    store.replace_model_predictions(prediction_rows(points, model_id, datetime.now(timezone.utc), cfg))
    return True


def active_model_id(store: Store) -> str | None:
    row = reg.active_model(store.read("ml_models")).first()
    return row["model_id"] if row else None


def run_forecast(spark: SparkSession, base_dir: str, store: Store, weeks_ahead: int = 4, save: bool = True,
                 dish_id: str | None = None, cfg: ForecastConfig = ForecastConfig(), state: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Forecast with the active model of ``store``; returns the forecast rows and the model id used.

    ``state`` is the ``history_state`` to start from, where the caller has it already.
    """
    h = check_horizon(weeks_ahead, cfg)
    model_id = active_model_id(store)
    if model_id is None:
        raise LookupError("no active model in the registry")
    model = store.load_model(model_id)
    factors = fc.factor_map(wk.stored_factor_lookup(spark, store.read("seasonal_factors")))
    state = history_state(spark, base_dir, dish_id, cfg) if state is None else state
    points = cut_lineage(model_points(model, state, factors, h, cfg), "forecast")
    saved = save_forecast(store, points, model_id, cfg) if save else False
    log.info("forecast of %s weeks used model %s (stored: %s)", h, model_id, saved)
    return forecast_rows(points, cfg), model_id


def generate_forecasts(spark: SparkSession, base_dir: str, store_root: str, weeks_ahead: int = 4,
                       save: bool = True) -> DataFrame:
    """Forecast every dish with history ``weeks_ahead`` weeks with the active model; optionally store it.

    The model used is logged; ``run_forecast`` also returns it.
    """
    rows, _ = run_forecast(spark, base_dir, Store(spark, store_root), weeks_ahead, save)
    return rows


def forecast_one_dish(spark: SparkSession, base_dir: str, store_root: str, dish_id: str,
                      weeks_ahead: int = 4) -> DataFrame:
    """Forecast one dish with the active model; nothing is stored. Unknown or inactive dishes give no rows."""
    rows, _ = run_forecast(spark, base_dir, Store(spark, store_root), weeks_ahead, save=False, dish_id=dish_id)
    return rows


def forecast_after_import(spark: SparkSession, base_dir: str, store: Store, manifests: DataFrame, original: DemandModel) -> DataFrame:
    """Import a model and forecast every dish with it, next to the same forecast by the model before it was saved.

    Both must agree; a difference means that the import changed the model.
    """
    import_manifests(store, manifests)
    cfg = ForecastConfig()
    state = history_state(spark, base_dir, cfg=cfg)  # joins all sale lines: once for both forecasts
    rows, model_id = run_forecast(spark, base_dir, store, save=False, state=state)
    factors = fc.factor_map(wk.stored_factor_lookup(spark, store.read("seasonal_factors")))
    before = forecast_rows(model_points(original, state, factors, cfg.default_horizon, cfg), cfg)
    before = before.select("dish_id", "week_start", F.col("predicted_demand").alias("original_demand"))
    return rows.join(before, ["dish_id", "week_start"]).select(
        F.lit(model_id).alias("model_id"), "dish_id", "dish_name", "week_start", "predicted_demand", "original_demand")


def save_predictions(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Store a four-week formula forecast for the active model, replacing only that model's forecasts.

    Returns the stored predictions table after the write.
    """
    store = Store(spark, store_root) if store_root else Store.from_tables(
        spark, new_work_folder(spark, "registry"), base_dir
    )
    model_id = active_model_id(store)
    if model_id is not None:
        points = cut_lineage(recursive_forecast_formula(spark, base_dir, 4), "formula-forecast")
        save_forecast(store, points, model_id)
    return store.read("predictions")


def model_roundtrip(spark: SparkSession, base_dir: str, model: DemandModel, path: str) -> DataFrame:
    """Score next-week features with ``model`` and with its saved-and-reloaded copy."""
    model.save(path)
    loaded = DemandModel.load(spark, path)
    cfg = ForecastConfig()
    factors = fc.factor_map(wk.stored_factor_lookup(spark, read_table(spark, base_dir, "seasonal_factors")))
    feats = cut_lineage(fc.next_week_features(history_state(spark, base_dir, cfg=cfg), factors, cfg), "features")
    before = model.transform(feats).select("dish_id", F.col("prediction").alias("score_before"))
    after = loaded.transform(feats).select("dish_id", F.col("prediction").alias("score_after"))
    return before.join(after, "dish_id")


# ---------------------------------------------------------------- reports over forecasting history


def stale_series_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dishes whose history ends before the latest week of any dish, with how many weeks behind."""
    state = history_state(spark, base_dir)
    latest = state.agg(F.max("last_week").alias("l")).first()["l"]
    if latest is None:
        return state.select("dish_id", "last_week", F.lit(0).alias("weeks_behind")).limit(0)
    return state.where(F.col("last_week") < F.lit(latest)).select(
        "dish_id", "last_week",
        F.floor(F.datediff(F.lit(latest), F.col("last_week")) / 7).cast("int").alias("weeks_behind"),
    )


def unsold_active_dishes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active dishes absent from weekly history, and why: no dated sale lines, or a NULL name or category."""
    t = SalesTables(spark, base_dir)
    active = sales_ops.active_dishes(t.dishes)
    dated = t.tickets.where(F.col("sale_date").isNotNull()).select(F.col("id").alias("sale_id"))
    wanted = bounded_broadcast(active.select(F.col("id").alias("dish_id")))
    lines = t.items.join(wanted, "dish_id", "left_semi").select("dish_id", "sale_id")
    sold = lines.join(dated, "sale_id", "left_semi").select(F.col("dish_id").alias("id")).distinct()
    flagged = active.join(sold.withColumn("_sold", F.lit(True)), "id", "left")
    in_history = F.col("_sold").isNotNull() & F.col("name").isNotNull() & F.col("category").isNotNull()
    return flagged.where(~in_history).select(
        "id", "name", "category",
        F.when(F.col("_sold").isNull(), F.lit("no_lines")).otherwise(F.lit("null_name_or_category")).alias("reason"),
    )


def imported_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly history rows with the extra inputs an externally trained model expects."""
    t = SalesTables(spark, base_dir)
    history = sales_ops.dish_history(t.items, t.tickets, t.dishes)
    return history.select(
        "dish_id", "week_start", "dish_category",
        F.col("dish_id").alias("meal_id"),
        F.col("dish_category").alias("category"),
        F.lit("Unknown").alias("cuisine"),
        F.lit(10).alias("center_id"),
    )


SERIES_STATE_SQL = f"""
WITH h AS ({DISH_HISTORY_SQL})
SELECT dish_id, arg_max(dish_name, week_start) AS dish_name, arg_max(dish_category, week_start) AS dish_category,
       MIN(week_start) AS first_week, MAX(week_start) AS last_week, COUNT(*) AS n_weeks, AVG(y) AS mean_y,
       arg_max(price, week_start) AS last_price
FROM h GROUP BY dish_id
"""

STALE_SERIES_REPORT_SQL = f"""
WITH h AS ({DISH_HISTORY_SQL}),
s AS (SELECT dish_id, MAX(week_start) AS last_week FROM h GROUP BY dish_id),
l AS (SELECT MAX(week_start) AS latest FROM h)
SELECT dish_id, last_week, CAST(floor(datediff('day', last_week, latest) / 7) AS INTEGER) AS weeks_behind
FROM s, l WHERE last_week < latest
"""

UNSOLD_ACTIVE_DISHES_SQL = """
WITH sold AS (SELECT DISTINCT si.dish_id FROM sale_items si JOIN sale_tickets t ON si.sale_id = t.id
              WHERE t.sale_date IS NOT NULL)
SELECT d.id, d.name, d.category,
       CASE WHEN s.dish_id IS NULL THEN 'no_lines' ELSE 'null_name_or_category' END AS reason
FROM dishes d LEFT JOIN sold s ON d.id = s.dish_id
WHERE d.is_active AND (s.dish_id IS NULL OR d.name IS NULL OR d.category IS NULL)
"""

IMPORTED_MODEL_INPUTS_SQL = f"""
SELECT dish_id, week_start, dish_category, dish_id AS meal_id, dish_category AS category,
       'Unknown' AS cuisine, 10 AS center_id
FROM ({DISH_HISTORY_SQL})
"""

RECURSIVE_FORECAST_FORMULA_SQL = f"""
WITH RECURSIVE h AS ({DISH_HISTORY_SQL}),
s AS (SELECT dish_id, MAX(week_start) AS last_week, SUM(y) AS sum_y, COUNT(*) AS n,
             arg_max(y, week_start) AS last_y FROM h GROUP BY dish_id),
r(dish_id, step, week_start, value, sum_y, n) AS (
  SELECT dish_id, 1, CAST(last_week + INTERVAL 7 DAY AS DATE),
         GREATEST(0.0, 0.5 * last_y + 0.5 * sum_y / n),
         sum_y + GREATEST(0.0, 0.5 * last_y + 0.5 * sum_y / n), n + 1
  FROM s
  UNION ALL
  SELECT dish_id, step + 1, CAST(week_start + INTERVAL 7 DAY AS DATE),
         GREATEST(0.0, 0.5 * value + 0.5 * sum_y / n),
         sum_y + GREATEST(0.0, 0.5 * value + 0.5 * sum_y / n), n + 1
  FROM r WHERE step < 4)
SELECT dish_id, step, week_start, value FROM r
"""


def model_roundtrip_scores(spark: SparkSession, base_dir: str, store_root: str | None = None,
                           config: TrainConfig | None = None) -> DataFrame:
    """Fit a model as the training job does, save it under its id, reload it and score next-week rows twice."""
    run = fit_and_evaluate(WeeklyData(spark, base_dir), config or TrainConfig.for_session(spark))
    store = Store(spark, store_root or new_work_folder(spark, "registry"))
    return model_roundtrip(spark, base_dir, run.model, store.model_path(str(uuid.uuid4())))


def backtest_points(spark: SparkSession, base_dir: str, origin, scorer, h: int, carry_from=None,
                    cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Recursive forecasts made from history before ``origin``, next to the demand later observed.

    One row per dish and step: the forecast week, the forecast value and the
    observed ``y`` of that dish and week (NULL when the week has no sales).
    """
    t = SalesTables(spark, base_dir)
    history = cut_lineage(sales_ops.dish_history(t.items, t.tickets, t.dishes), "history")  # read before and after the origin
    before = history.where(F.col("week_start") < F.lit(origin))
    state = cut_lineage(fc.series_state(before, cfg), "backtest-state")
    carry = ()
    if carry_from is not None:
        state = cut_lineage(carry_from.spec.transform(state), "backtest-encoded")
        carry = tuple(carry_from.spec.feature_columns())
    factors = fc.factor_map(wk.stored_factor_lookup(spark, read_table(spark, base_dir, "seasonal_factors")))
    points = fc.recursive_forecast(state, scorer, factors, h, cfg, carry=carry)
    observed = history.select("dish_id", "week_start", F.col("y").alias("actual"))
    return points.join(observed, ["dish_id", "week_start"], "left")


def forecast_backtest(spark: SparkSession, base_dir: str, h: int = 4, config: TrainConfig | None = None) -> DataFrame:
    """Accuracy by horizon step of the recursive model forecast made at the holdout cutoff.

    The model is fitted on the training split; each dish is then forecast ``h``
    weeks ahead from its history before the cutoff, feeding predictions back,
    and compared with the demand observed in those weeks. One row per step:
    dishes forecast, weeks with observed demand, mean absolute error and bias.
    """
    cfg = ForecastConfig()
    h = check_horizon(h, cfg)
    wd = WeeklyData(spark, base_dir, cfg)
    run = fit_and_evaluate(wd, config or TrainConfig.for_session(spark))
    joined = backtest_points(spark, base_dir, wd.cutoff, model_scorer(run.model, encoded=True), h,
                             carry_from=run.model, cfg=cfg)
    err = F.col("value") - F.col("actual")
    return joined.groupBy("step").agg(
        F.count(F.lit(1)).alias("dishes"),
        F.count("actual").alias("matched"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )
