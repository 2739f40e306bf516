import datetime as dt

import pytest
from pyspark.sql import functions as F

from menucast.config import ForecastConfig
from menucast.operators import evaluation as ev
from menucast.operators import features as feat
from menucast.operators import weekly as wk

D0 = dt.date(2024, 1, 1)


def _week(i):
    return D0 + dt.timedelta(days=7 * i)


def test_price_imputation_and_rolling_mean(spark):
    rows = [("a", _week(0), 10.0), ("a", _week(1), None), ("a", _week(2), 20.0), ("b", _week(0), None),
            ("c", _week(0), -5.0)]
    df = spark.createDataFrame(rows, "dish_id string, week_start date, price double").withColumn("y", F.lit(1.0))
    out = wk.rolling_price(wk.impute_price(df)).orderBy("dish_id", "week_start").collect()
    assert [(r.dish_id, r.price) for r in out] == [("a", 10.0), ("a", 15.0), ("a", 20.0), ("b", 10.0), ("c", 0.0)]
    assert [r.avg_price_last4 for r in out if r.dish_id == "a"] == [10.0, 12.5, 15.0]


def test_price_column_entirely_missing_stays_missing(spark):
    df = spark.createDataFrame([("a", _week(0), None)], "dish_id string, week_start date, price double")
    assert wk.impute_price(df).first().price is None


def test_monthly_factors(spark):
    rows = [("a", dt.date(2024, 1, 1), 10.0), ("b", dt.date(2024, 1, 8), 20.0), ("c", dt.date(2024, 1, 15), 30.0),
            ("a", dt.date(2024, 2, 5), 60.0)]
    df = spark.createDataFrame(rows, "dish_id string, week_start date, y double")
    got = {r.month: r.factor for r in wk.monthly_factors(df).collect()}
    assert got == pytest.approx({1: 0.5, 2: 1.5})
    zero = df.withColumn("y", F.lit(0.0))
    assert {r.month: r.factor for r in wk.monthly_factors(zero).collect()} == {1: 0.0, 2: 0.0}
    attached = wk.attach_factor(spark.createDataFrame([(dt.date(2024, 3, 4),)], "week_start date"),
                                wk.monthly_factors(df))
    assert attached.first().seasonal_factor_weekly == 1.0


def test_stored_factor_lookup(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [("1", t0, 1, 0, 0.9, "x"), ("2", t1, 1, 0, 1.1, "x"), ("3", t1, 2, 3, 2.0, "weekday row"),
            ("4", t1, 4, 0, float("nan"), "x"), ("5", t0, 4, 0, 0.7, "x")]
    sf = spark.createDataFrame(rows, "id string, created_at timestamp, month int, day_of_week int, factor double, "
                                     "description string")
    got = {r.month: (r.factor, r.found) for r in wk.stored_factor_lookup(spark, sf).collect()}
    assert len(got) == 12
    assert got[1] == (1.1, True)
    assert got[2] == (1.0, False)
    assert got[3] == (1.0, False)
    assert got[4] == (0.7, True)


def test_lags_skip_missing_weeks_and_week_index(spark):
    rows = [("a", dt.date(2024, 1, 1), 5.0), ("a", dt.date(2024, 1, 8), 7.0), ("a", dt.date(2024, 1, 29), 9.0)]
    df = spark.createDataFrame(rows, "dish_id string, week_start date, y double")
    out = feat.add_calendar(df.withColumns(feat.lag_exprs()), dt.date(2024, 1, 1)).orderBy("week_start").collect()
    assert [r.y_lag_1 for r in out] == [None, 5.0, 7.0]
    assert [r.week_idx for r in out] == [0, 1, 4]


def test_training_row_needs_52_earlier_rows(spark):
    rows = [("a", "A", "main", _week(i), float(i + 1), 1.0, 1.0, 1.0) for i in range(53)]
    ds = spark.createDataFrame(rows, "dish_id string, dish_name string, dish_category string, week_start date, "
                                     "y double, price double, avg_price_last4 double, seasonal_factor_weekly double")
    out = feat.training_table(ds, D0).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.y_lag_1, r.y_lag_52) == (52.0, 1.0)
    assert r.y_roll_mean_4 == pytest.approx(50.5)
    assert r.y_roll_std_4 == pytest.approx(1.290994, abs=1e-6)
    cov = feat.coverage(ds).first()
    assert (cov.weekly_rows, cov.training_rows, cov.first_training_week) == (53, 1, _week(52))


@pytest.mark.parametrize("n,k", [(1, 1), (2, 1), (4, 1), (5, 1), (8, 2), (9, 8), (42, 8), (43, 9), (100, 20)])
def test_holdout_weeks(n, k):
    assert ev.holdout_weeks(n, ForecastConfig()) == k


def test_split_has_one_cutoff(spark):
    rows = [("a", _week(i), 1.0) for i in range(20)] + [("b", _week(i), 1.0) for i in range(5, 12)]
    df = spark.createDataFrame(rows, "dish_id string, week_start date, y double")
    summary = ev.split_summary(df).collect()
    test_weeks = sorted(r.week_start for r in summary if r.split == "test")
    train_weeks = sorted(r.week_start for r in summary if r.split == "train")
    assert len(test_weeks) == 8 and max(train_weeks) < min(test_weeks)


def test_target_encoding_with_unseen_fallback(spark):
    train = spark.createDataFrame([("a", 2.0), ("a", 4.0), ("b", 10.0), ("c", 20.0)], "dish_id string, y double")
    per_dish, overall = ev.target_encoding(train)
    test = spark.createDataFrame([("a",), ("c",), ("z",)], "dish_id string")
    got = {r.dish_id: r.dish_id_te for r in ev.apply_target_encoding(test, per_dish, overall).collect()}
    assert got == {"a": 3.0, "c": 20.0, "z": 9.0}


def test_positive_metrics(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 12.0), (20.0, 18.0), (30.0, 33.0)], "y double, p double")
    m = ev.positive_metrics(df).first()
    assert (m.n_pos, m.n_total) == (3, 4)
    assert m.mae_pos == pytest.approx(2.333333, abs=1e-6)
    assert m.rmse_pos == pytest.approx(2.380476, abs=1e-6)
    assert m.r2_pos == pytest.approx(0.915, abs=1e-9)
    assert m.mape_pos == pytest.approx(13.333333, abs=1e-6)
    one = ev.positive_metrics(spark.createDataFrame([(0.0, 1.0), (10.0, 9.0)], "y double, p double")).first()
    assert (one.n_pos, one.n_total) == (1, 2)
    assert [one.mae_pos, one.rmse_pos, one.mape_pos, one.r2_pos] == [None] * 4
    assert ev.rmse(df).first().rmse == pytest.approx(3.2403703, abs=1e-6)
    assert ev.mape_positive(df).first().mape_pos == pytest.approx(13.333333, abs=1e-6)
    const = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "y double, p double")
    assert ev.positive_metrics(const).first().r2_pos == 1.0
    const_off = spark.createDataFrame([(5.0, 4.0), (5.0, 5.0)], "y double, p double")
    assert ev.positive_metrics(const_off).first().r2_pos == 0.0
