"""Each job against a plain SQL statement of its result, run in DuckDB over the same tables.

The odd copy of the tables carries NULLs, repeated rows, repeated keys and
unreadable values, so these comparisons cover the cleaning rules too.
"""

import pytest

from menucast.plans import analytics, demand, features, forecasting, kitchen, menu, refresh, registry, reports, trends
from frames import assert_frames_match, duck

CASES = [
    (demand, "active_dishes", demand.ACTIVE_DISHES_SQL),
    (demand, "parse_quantities", demand.PARSE_QUANTITIES_SQL),
    (demand, "sales_fact", demand.SALES_FACT_SQL),
    (demand, "weekly_demand", demand.WEEKLY_DEMAND_SQL),
    (demand, "dish_history", demand.DISH_HISTORY_SQL),
    (demand, "quarantine_sale_lines", demand.QUARANTINE_SALE_LINES_SQL),
    (features, "build_weekly_dataset", features.BUILD_WEEKLY_DATASET_SQL),
    (features, "weekly_price_imputation", features.WEEKLY_PRICE_IMPUTATION_SQL),
    (features, "monthly_seasonal_factors", features.MONTHLY_SEASONAL_FACTORS_SQL),
    (features, "lookup_seasonal_factor", features.LOOKUP_SEASONAL_FACTOR_SQL),
    (features, "calendar_features", features.CALENDAR_FEATURES_SQL),
    (features, "demand_lags", features.DEMAND_LAGS_SQL),
    (features, "demand_rolling_stats", features.DEMAND_ROLLING_STATS_SQL),
    (features, "build_training_table", features.BUILD_TRAINING_TABLE_SQL),
    (features, "training_coverage", features.TRAINING_COVERAGE_SQL),
    (features, "temporal_split", features.TEMPORAL_SPLIT_SQL),
    (features, "target_encode", features.TARGET_ENCODE_SQL),
    (features, "profile_categoricals", features.PROFILE_CATEGORICALS_SQL),
    (features, "auto_encode_vocabulary", features.AUTO_ENCODE_VOCABULARY_SQL),
    (features, "holdout_metrics_naive", features.HOLDOUT_METRICS_NAIVE_SQL),
    (features, "seasonal_naive_metrics", features.SEASONAL_NAIVE_METRICS_SQL),
    (features, "export_weekly_csv", features.BUILD_WEEKLY_DATASET_SQL),
    (forecasting, "series_state", forecasting.SERIES_STATE_SQL),
    (forecasting, "recursive_forecast_formula", forecasting.RECURSIVE_FORECAST_FORMULA_SQL),
    (forecasting, "stale_series_report", forecasting.STALE_SERIES_REPORT_SQL),
    (forecasting, "unsold_active_dishes", forecasting.UNSOLD_ACTIVE_DISHES_SQL),
    (forecasting, "imported_model_inputs", forecasting.IMPORTED_MODEL_INPUTS_SQL),
    (registry, "active_model", registry.ACTIVE_MODEL_SQL),
    (registry, "show_active_model", registry.SHOW_ACTIVE_MODEL_SQL),
    (registry, "resolve_creator", registry.RESOLVE_CREATOR_SQL),
    (registry, "validate_job_requests", registry.VALIDATE_JOB_REQUESTS_SQL),
    (registry, "training_history_summary", registry.TRAINING_HISTORY_SUMMARY_SQL),
    (registry, "model_registry_audit", registry.MODEL_REGISTRY_AUDIT_SQL),
    (registry, "serve_latest_predictions", registry.SERVE_LATEST_PREDICTIONS_SQL),
    (registry, "dedupe_stored_predictions", registry.DEDUPE_STORED_PREDICTIONS_SQL),
    (registry, "forecast_vs_actual", registry.FORECAST_VS_ACTUAL_SQL),
    (registry, "forecast_accuracy_by_model", registry.FORECAST_ACCURACY_BY_MODEL_SQL),
    (analytics, "category_weekly_demand", analytics.CATEGORY_WEEKLY_DEMAND_SQL),
    (analytics, "category_seasonal_factors", analytics.CATEGORY_SEASONAL_FACTORS_SQL),
    (analytics, "top_dishes_per_week", analytics.TOP_DISHES_PER_WEEK_SQL),
    (analytics, "demand_by_weekday", analytics.DEMAND_BY_WEEKDAY_SQL),
    (analytics, "weather_demand_profile", analytics.WEATHER_DEMAND_PROFILE_SQL),
    (analytics, "dish_gap_report", analytics.DISH_GAP_REPORT_SQL),
    (analytics, "intermittent_demand_classes", analytics.INTERMITTENT_DEMAND_CLASSES_SQL),
    (analytics, "demand_anomalies", analytics.DEMAND_ANOMALIES_SQL),
    (analytics, "late_arrivals_by_week", analytics.LATE_ARRIVALS_BY_WEEK_SQL),
    (analytics, "repeated_sale_lines", analytics.REPEATED_SALE_LINES_SQL),
    (features, "prepare_training_period", features.PREPARE_TRAINING_PERIOD_SQL),
    (kitchen, "daily_prep_plan", kitchen.DAILY_PREP_PLAN_SQL),
    (kitchen, "price_change_weeks", kitchen.PRICE_CHANGE_WEEKS_SQL),
    (refresh, "incremental_weekly_refresh", demand.WEEKLY_DEMAND_SQL),
    (trends, "trailing_demand", trends.TRAILING_DEMAND_SQL),
    (trends, "demand_trends", trends.DEMAND_TRENDS_SQL),
    (reports, "sales_totals", reports.SALES_TOTALS_SQL),
    (reports, "prices_during_sales_gaps", reports.PRICES_DURING_SALES_GAPS_SQL),
    (menu, "dishes_sold_together", menu.DISHES_SOLD_TOGETHER_SQL),
    (menu, "new_dish_forecasts", menu.NEW_DISH_FORECASTS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, odd, module, name, sql):
    result = getattr(module, name)(spark, odd)
    expected = duck(odd, sql)
    assert list(result.columns) == list(expected.columns)
    assert_frames_match(result, expected)


def test_serve_latest_is_ordered(spark, odd):
    rows = registry.serve_latest_predictions(spark, odd).collect()
    keys = [(r.week_start, r.dish_name is not None, r.dish_name or "") for r in rows]
    assert keys == sorted(keys)
