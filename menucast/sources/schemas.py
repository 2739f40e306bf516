"""Declared schemas of the stored tables, validated on every read."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DISHES = _schema(
    ("id", StringType()), ("name", StringType()), ("category", StringType()),
    ("price", DoubleType()), ("is_active", BooleanType()),
)

SALE_TICKETS = _schema(
    ("id", StringType()), ("sale_date", DateType()), ("day_of_week", IntegerType()),
    ("is_weekend", BooleanType()), ("is_holiday", BooleanType()), ("weather", StringType()),
    ("recorded_at", TimestampType()),
)

SALE_ITEMS = _schema(
    ("id", LongType()), ("sale_id", StringType()), ("dish_id", StringType()), ("quantity", StringType()),
)

DISH_PRICES = _schema(
    ("id", LongType()), ("dish_id", StringType()), ("valid_from", DateType()), ("price", DoubleType()),
)

PREDICTIONS = _schema(
    ("id", StringType()), ("confidence_level", DecimalType(5, 2)), ("created_at", TimestampType()),
    ("predicted_date", DateType()), ("predicted_quantity", LongType()), ("seasonal_factor", DoubleType()),
    ("trend_factor", DoubleType()), ("weather_factor", StringType()), ("created_by", StringType()),
    ("dish_id", StringType()), ("model_id", StringType()),
)

APP_USERS = _schema(("id", StringType()), ("username", StringType()))

SEASONAL_FACTORS = _schema(
    ("id", StringType()), ("created_at", TimestampType()), ("month", IntegerType()),
    ("day_of_week", IntegerType()), ("factor", DoubleType()), ("description", StringType()),
)

ML_MODELS = _schema(
    ("id", StringType()), ("model_name", StringType()), ("model_type", StringType()), ("version", StringType()),
    ("mae", DecimalType(10, 4)), ("rmse", DecimalType(10, 4)), ("r2", DecimalType(10, 4)),
    ("parameters", StringType()), ("trained_at", TimestampType()), ("created_at", TimestampType()),
    ("is_active", BooleanType()), ("created_by", StringType()),
)

MODEL_TRAINING_HISTORY = _schema(
    ("id", StringType()), ("model_id", StringType()), ("status", StringType()), ("r2before", DoubleType()),
    ("r2after", DoubleType()), ("data_points_used", LongType()), ("training_start", TimestampType()),
    ("training_end", TimestampType()), ("created_at", TimestampType()), ("created_by", StringType()),
    ("error_message", StringType()),
)

MODEL_MANIFESTS = _schema(
    ("manifest_id", StringType()), ("received_at", TimestampType()), ("source_path", StringType()),
    ("body", StringType()),
)

JOB_REQUESTS = _schema(
    ("request_id", StringType()), ("requested_at", TimestampType()), ("kind", StringType()),
    ("created_by", StringType()), ("dish_id", StringType()), ("weeks_ahead", IntegerType()),
    ("save_to_db", BooleanType()), ("async_mode", BooleanType()),
)

WEEKLY_DEMAND = _schema(
    ("dish_id", StringType()), ("dish_name", StringType()), ("dish_category", StringType()),
    ("week_start", DateType()), ("y", DoubleType()), ("price", DoubleType()),
)

TABLES = {
    "dishes": DISHES,
    "sale_tickets": SALE_TICKETS,
    "sale_items": SALE_ITEMS,
    "dish_prices": DISH_PRICES,
    "predictions": PREDICTIONS,
    "app_users": APP_USERS,
    "seasonal_factors": SEASONAL_FACTORS,
    "ml_models": ML_MODELS,
    "model_training_history": MODEL_TRAINING_HISTORY,
    "model_manifests": MODEL_MANIFESTS,
    "job_requests": JOB_REQUESTS,
}
