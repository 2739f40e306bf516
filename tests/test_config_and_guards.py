import pytest

from menucast.config import TrainConfig
from menucast.plans import forecasting


def test_train_profile_from_session(spark):
    keys = ["spark.menucast.train.profile", "spark.menucast.train.trees", "spark.menucast.train.depth"]
    try:
        assert TrainConfig.for_session(spark) == TrainConfig.quick()
        spark.conf.unset("spark.menucast.train.profile")
        full = TrainConfig.for_session(spark)
        assert (full.n_trees, full.max_depth, full.learning_rate, full.seed) == (1600, 10, 0.03, 42)
        spark.conf.set("spark.menucast.train.trees", "7")
        spark.conf.set("spark.menucast.train.depth", "3")
        small = TrainConfig.for_session(spark)
        assert (small.n_trees, small.max_depth) == (7, 3)
    finally:
        for k in keys:
            spark.conf.unset(k)
        spark.conf.set("spark.menucast.train.profile", "quick")


def test_recorded_settings():
    params = TrainConfig().params()
    assert params == {
        "n_estimators": 1600, "max_depth": 10, "learning_rate": 0.03, "min_child_weight": 1,
        "subsample": 0.9, "colsample_bytree": 0.9, "max_bins": 256, "random_state": 42,
    }


@pytest.mark.parametrize("weeks", [0, -1, 53])
def test_forecast_horizon_outside_range_is_an_error(spark, sf0001, tmp_path, weeks):
    with pytest.raises(ValueError):
        forecasting.forecast_one_dish(spark, sf0001, str(tmp_path), "any-dish", weeks_ahead=weeks)


def test_forecast_without_active_model_is_an_error(spark, sf0001, tmp_path):
    with pytest.raises(LookupError):
        forecasting.generate_forecasts(spark, sf0001, str(tmp_path / "empty-store"), weeks_ahead=4, save=False)
