"""Model registry operators: active model, creators, run records, imports and audits.

Registry tables are small and fixed in size; these operators are still plain
DataFrame plans so that they run wherever the registry lives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menucast.config import TrainConfig
from menucast.functions.columns import is_uuid_text, utc_format
from menucast.operators.common import bounded_broadcast

VERSION_FORMAT = "'v'yyyyMMdd_HHmmss"
REQUEST_KINDS = ["train", "predict_all", "predict_one", "latest", "active_model"]


def active_model(ml_models: DataFrame) -> DataFrame:
    """The active model with the latest ``trained_at`` (NULL ranks lowest, ties by smallest id)."""
    return (
        ml_models.where(F.col("is_active") == F.lit(True))
        .orderBy(F.col("trained_at").desc_nulls_last(), F.col("id").asc())
        .limit(1)
        .select(F.col("id").alias("model_id"), "trained_at")
    )


def active_model_record(ml_models: DataFrame) -> DataFrame:
    chosen = active_model(ml_models).select(F.col("model_id").alias("id"))
    return ml_models.join(chosen, "id", "left_semi").select(
        "id", "model_name", "model_type", "version",
        F.col("mae").cast("double").alias("mae"),
        F.col("rmse").cast("double").alias("rmse"),
        F.col("r2").cast("double").alias("r2"),
        "trained_at", "created_at",
    )


def resolve_creator(requests: DataFrame, users: DataFrame, col: str = "created_by") -> DataFrame:
    """Add ``creator``: a UUID-looking value as given, else the id of the user with exactly that name.

    Several users sharing a name resolve to the smallest id; NULL, empty and
    unknown names resolve to NULL.
    """
    by_name = users.where(F.col("username").isNotNull()).groupBy("username").agg(F.min("id").alias("_uid"))
    raw = F.col(col)
    looked = requests.join(bounded_broadcast(by_name), raw == F.col("username"), "left")
    creator = (
        F.when(raw.isNull() | (raw == F.lit("")), F.lit(None).cast("string"))
        .when(is_uuid_text(raw), raw)
        .otherwise(F.col("_uid"))
    )
    return looked.withColumn("creator", creator).drop("username", "_uid")


def validate_requests(requests: DataFrame, users: DataFrame, cfg_default_weeks: int = 4,
                      max_weeks: int = 52) -> DataFrame:
    """Validate queued requests, apply defaults and resolve the requesting user of train requests."""
    kind = F.col("kind")
    forecast = kind.isin("predict_all", "predict_one")
    weeks = F.when(forecast, F.coalesce(F.col("weeks_ahead"), F.lit(cfg_default_weeks)))
    save = (
        F.when(kind == "predict_all", F.coalesce(F.col("save_to_db"), F.lit(True)))
        .when(kind == "predict_one", F.coalesce(F.col("save_to_db"), F.lit(False)))
    )
    resolved = resolve_creator(requests, users)
    invalid = (
        ~F.coalesce(kind.isin(*REQUEST_KINDS), F.lit(False))
        | ((kind == "predict_one") & F.col("dish_id").isNull())
        | (forecast & ((weeks < 1) | (weeks > max_weeks)))
    )
    return resolved.select(
        "request_id",
        "kind",
        (~F.coalesce(invalid, F.lit(False))).alias("valid"),
        weeks.cast("int").alias("weeks"),
        save.alias("save"),
        F.when(kind == "train", F.col("creator")).alias("creator"),
    )


def version_text(ts: Column) -> Column:
    """``v`` followed by the UTC time as yyyyMMdd_HHmmss."""
    return utc_format(ts, VERSION_FORMAT)


def metrics_json(metrics: DataFrame, cfg: TrainConfig) -> Column:
    """Parameters JSON of a trained model: its eight settings and six metrics (NULL stays null)."""
    params = F.struct(*[F.lit(v).alias(k) for k, v in cfg.params().items()])
    mets = F.struct(
        "mae_pos", "rmse_pos", "mape_pos", "r2_pos",
        F.col("n_pos").alias("n_pos"), F.col("n_total").alias("n_total"),
    )
    return F.to_json(F.struct(params.alias("model_params"), mets.alias("metrics")), {"ignoreNullFields": "false"})


def dec4(c: Column) -> Column:
    return F.bround(c, 4).cast(T.DecimalType(10, 4))


def training_run_rows(metrics: DataFrame, cfg: TrainConfig, model_id: str, history_id: str,
                      created_by: Column, now: Column, started: Column) -> tuple[DataFrame, DataFrame]:
    """The ml_models row (active, type global) and the SUCCESS history row of one training run."""
    base = metrics.select("*", created_by.alias("_creator"), now.alias("_now"), started.alias("_start"))
    model_row = base.select(
        F.lit(model_id).alias("id"),
        F.lit(cfg.model_name).alias("model_name"),
        F.lit(cfg.model_type).alias("model_type"),
        version_text(F.col("_now")).alias("version"),
        dec4(F.col("mae_pos")).alias("mae"),
        dec4(F.col("rmse_pos")).alias("rmse"),
        dec4(F.col("r2_pos")).alias("r2"),
        metrics_json(base, cfg).alias("parameters"),
        F.col("_now").alias("trained_at"),
        F.col("_now").alias("created_at"),
        F.lit(True).alias("is_active"),
        F.col("_creator").cast("string").alias("created_by"),
    )
    history_row = base.select(
        F.lit(history_id).alias("id"),
        F.lit(model_id).alias("model_id"),
        F.lit("SUCCESS").alias("status"),
        F.lit(None).cast("double").alias("r2before"),
        F.col("r2_pos").alias("r2after"),
        F.col("n_total").cast("long").alias("data_points_used"),
        F.col("_start").alias("training_start"),
        F.col("_now").alias("training_end"),
        F.col("_now").alias("created_at"),
        F.col("_creator").cast("string").alias("created_by"),
        F.lit(None).cast("string").alias("error_message"),
    )
    return model_row, history_row


# --------------------------------------------------------------------------- manifests

# NaN and infinite numbers outside of strings, which strict JSON doesn't have, and what stands before them.
NOT_FINITE = r'\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|[NI-])*?)(?:NaN|-?Infinity)'

IMPORTED_MODEL_NAME = "Global demand model (imported artifact)"


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """One row per manifest: whether it can be imported, its model path, metrics and parameters JSON.

    A manifest is importable when its whole body is one JSON object (NaN tokens
    allowed) whose ``model`` is a non-empty string. Each metric takes the nested
    cross-validation value, falling back to the full-history value when that is
    absent, no number or not finite; 0 is a value. Metrics are rounded half-even to
    4 decimals.
    """
    # within brackets, text after the object is an error or a second element
    body = F.concat(F.lit("["), F.regexp_replace("body", NOT_FINITE, "$1null"), F.lit("]"))
    parsed = manifests.withColumn("_all", F.try_parse_json(body)).withColumn("_j", F.try_variant_get("_all", "$[0]", "variant"))

    def value(path: str, kind: str) -> Column:
        return F.try_variant_get("_j", path, kind)

    ok = F.coalesce(
        F.schema_of_variant("_j").startswith("OBJECT") & F.try_variant_get("_all", "$[1]", "variant").isNull()
        & (F.schema_of_variant(value("$.model", "variant")) == "STRING") & (value("$.model", "string") != ""), F.lit(False))

    def pick(a: str, b: str) -> Column:
        return F.bround(F.coalesce(_finite(value(f"$.training_info.nested_cv_best_outer.{a}", "double")),
                                   _finite(value(f"$.training_info.full_history_metrics.{b}", "double"))), 4)

    bp = value("$.best_params", "variant")
    params = F.when(bp.isNull() | F.is_variant_null(bp), F.parse_json(F.lit("{}"))).otherwise(bp)
    out = parsed.select(
        "manifest_id", "received_at", ok.alias("imported"),
        value("$.model", "string").alias("_model"), pick("MAE_pos", "MAE").alias("_mae"),
        pick("RMSE_pos", "RMSE").alias("_rmse"), pick("R2_pos", "R2").alias("_r2"), params.alias("_params"),
    )
    parameters = F.to_json(
        F.struct(
            F.col("_params").alias("model_params"),
            F.struct(
                F.col("_mae").alias("MAE_pos"), F.col("_rmse").alias("RMSE_pos"), F.col("_r2").alias("R2_pos")
            ).alias("metrics"),
        ),
        {"ignoreNullFields": "false"},
    )
    return out.select(
        "manifest_id",
        "received_at",
        "imported",
        F.when(F.col("imported"), F.col("_model")).alias("model_path"),
        F.when(F.col("imported"), F.col("_mae").cast(T.DecimalType(10, 4))).alias("mae"),
        F.when(F.col("imported"), F.col("_rmse").cast(T.DecimalType(10, 4))).alias("rmse"),
        F.when(F.col("imported"), F.col("_r2").cast(T.DecimalType(10, 4))).alias("r2"),
        F.when(F.col("imported"), parameters).alias("parameters"),
    )


def imported_model_rows(parsed: DataFrame, now: Column) -> DataFrame:
    """New ml_models rows for imported manifests, in arrival order; only the last one is active."""
    imported = parsed.where(F.col("imported"))
    last = imported.orderBy(F.col("received_at").desc(), F.col("manifest_id").desc()).limit(1).select(
        F.col("manifest_id").alias("_last")
    )
    rows = imported.join(F.broadcast(last), F.col("manifest_id") == F.col("_last"), "left")
    return rows.select(
        F.expr("uuid()").alias("id"),
        F.lit(IMPORTED_MODEL_NAME).alias("model_name"),
        F.lit("global").alias("model_type"),
        version_text(now).alias("version"),
        "mae", "rmse", "r2", "parameters",
        now.alias("trained_at"),
        now.alias("created_at"),
        F.col("_last").isNotNull().alias("is_active"),
        F.lit(None).cast("string").alias("created_by"),
        "manifest_id",
        "model_path",
    )


def deactivate_all(ml_models: DataFrame) -> DataFrame:
    return ml_models.withColumn("is_active", F.lit(False))


# --------------------------------------------------------------------------- audits


def history_summary(history: DataFrame, ml_models: DataFrame) -> DataFrame:
    """Per model id of the training history (NULL is one group): runs, outcomes, last run, registry membership."""
    ids = ml_models.select(F.col("id").alias("_mid")).distinct()
    agg = history.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("successes"),
        F.max("training_end").alias("last_end"),
        F.max("data_points_used").alias("max_points"),
    )
    return agg.join(ids, F.col("model_id") == F.col("_mid"), "left").select(
        "model_id",
        F.col("runs").cast("long").alias("runs"),
        F.col("successes").cast("long").alias("successes"),
        (F.col("runs") - F.col("successes")).cast("long").alias("failures"),
        "last_end",
        "max_points",
        F.col("_mid").isNotNull().alias("in_registry"),
    )


def registry_audit(ml_models: DataFrame, history: DataFrame) -> DataFrame:
    """Per model: version matches its UTC training time, a successful run is logged, active flag."""
    ok_runs = history.where(F.col("status") == "SUCCESS").select(F.col("model_id").alias("_ok")).distinct()
    expected = version_text(F.col("trained_at"))
    return ml_models.join(ok_runs, F.col("id") == F.col("_ok"), "left").select(
        "id",
        F.coalesce(F.col("version") == expected, F.lit(False)).alias("version_ok"),
        F.col("_ok").isNotNull().alias("has_success_run"),
        "is_active",
    )
