import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from menucast.config import TrainConfig
from menucast.operators import registry as reg
from menucast.operators.evaluation import positive_metrics
from menucast.plans import forecasting
from menucast.plans import registry as jobs
from menucast.sources.schemas import ML_MODELS, PREDICTIONS

UTC = dt.timezone.utc


def _models(spark, rows):
    full = []
    for mid, active, trained in rows:
        full.append((mid, "m", "global", "v", None, None, None, None, trained, trained, active, None))
    return spark.createDataFrame(full, ML_MODELS)


def test_active_model_prefers_latest_then_smallest_id(spark):
    t1, t2, t3 = (dt.datetime(2024, m, 1, tzinfo=UTC) for m in (1, 2, 3))
    models = _models(spark, [("m1", True, t1), ("m2", True, t2), ("m3", False, t3)])
    assert [r.model_id for r in reg.active_model(models).collect()] == ["m2"]
    tie = _models(spark, [("b", True, t2), ("a", True, t2), ("c", True, None), ("d", None, t3)])
    assert [r.model_id for r in reg.active_model(tie).collect()] == ["a"]
    none = _models(spark, [("x", False, t1)])
    assert reg.active_model(none).count() == 0


def test_resolve_creator(spark):
    # made-up user ids and names for the test
    users = spark.createDataFrame(
        [("11111111-1111-4111-8111-111111111111", "ana"), ("00000000-0000-4000-8000-000000000002", "bo"),
         ("00000000-0000-4000-8000-000000000001", "bo"), ("33333333-3333-4333-8333-333333333333", "")],
        "id string, username string",
    )
    unknown_uuid = "99999999-9999-4999-8999-999999999999"
    reqs = spark.createDataFrame(
        [(1, unknown_uuid), (2, "ana"), (3, "nobody"), (4, ""), (5, None), (6, "bo"), (7, "Ana"),
         (8, "{" + unknown_uuid.upper() + "}")],
        "i int, created_by string",
    )
    got = [r.creator for r in reg.resolve_creator(reqs, users).orderBy("i").collect()]
    assert got == [unknown_uuid, "11111111-1111-4111-8111-111111111111", None, None, None,
                   "00000000-0000-4000-8000-000000000001", None, "{" + unknown_uuid.upper() + "}"]


def test_manifest_metrics_and_rejections(spark):
    bodies = [
        ("a", json.dumps({"model": "p/a", "best_params": {"n_estimators": 5},
                          "training_info": {"nested_cv_best_outer": {"MAE_pos": 1.23456},
                                            "full_history_metrics": {"RMSE": 2.0}}})),
        ("b", '{"model": "p/b", "training_info": {"nested_cv_best_outer": {"MAE_pos": NaN, "R2_pos": 0.0},'
              ' "full_history_metrics": {"MAE": 3.33335}}}'),
        ("c", '{"best_params": {}, "training_info": null}'),
        ("d", '{"model": "p/d", "training_info": {"nested_cv_best_outer": {"MAE_pos": 1.0'),
        ("e", '{"model": "", "best_params": {}}'),
        ("f", '{"model": "p/f", "training_info": null, "best_params": null}'),
    ]
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    manifests = spark.createDataFrame([(m, t, "src", b) for m, b in bodies],
                                      "manifest_id string, received_at timestamp, source_path string, body string")
    got = {r.manifest_id: r for r in reg.parse_manifests(manifests).collect()}
    assert [got[k].imported for k in "abcdef"] == [True, True, False, False, False, True]
    a = got["a"]
    assert (float(a.mae), float(a.rmse), a.r2) == (1.2346, 2.0, None)
    params = json.loads(a.parameters)
    assert params["model_params"] == {"n_estimators": 5}
    assert params["metrics"] == {"MAE_pos": 1.2346, "RMSE_pos": 2.0, "R2_pos": None}
    b = got["b"]
    assert (float(b.mae), b.rmse, float(b.r2)) == (3.3334, None, 0.0)
    assert json.loads(got["f"].parameters)["model_params"] == {}
    assert got["c"].mae is None and got["c"].parameters is None


def _prediction(spark, rows):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame(
        [(f"id{i}", None, t, dt.date(2024, 1, 1), 1, 1.0, 1.0, "normal", None, dish, model)
         for i, (model, dish) in enumerate(rows)],
        PREDICTIONS,
    )


def test_forecast_rounding(spark):
    pts = spark.createDataFrame(
        [("d", "D", 1, dt.date(2024, 1, 1), float(v)) for v in (0.0, 2.5, 3.499, 0.0)],
        "dish_id string, dish_name string, step int, week_start date, value double",
    )
    served = [r.predicted_demand for r in forecasting.forecast_rows(pts).collect()]
    stored = [r.predicted_quantity for r in forecasting.prediction_rows(pts, "m", dt.datetime.now(UTC)).collect()]
    assert served == [0.0, 2.5, 3.5, 0.0] and stored == [0, 2, 4, 0]


def test_clamp_reads_nan_and_negatives_as_zero(spark):
    from menucast.operators.evaluation import clamp_score

    df = spark.createDataFrame([(-3.0,), (2.5,), (float("nan"),), (None,)], "p double")
    assert [r[0] for r in df.select(clamp_score(F.col("p"))).collect()] == [0.0, 2.5, 0.0, 0.0]
