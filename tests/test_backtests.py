import datetime as dt
from random import Random

from pyspark.sql import functions as F
from menucast.plans.backtests import add_ranges, error_bounds
from menucast.plans.features import WeeklyData


def test_ranges_use_exact_ranks(spark):
    random = Random(2)
    errors = [(f"d{i % 40}", 1 + i % 2, float(random.randrange(-30, 30))) for i in range(900)] + [("few", 1, -5.0)] * 9 + [("few", 3, 1.0)]
    frame = spark.createDataFrame(errors, "dish_id string, step int, error double")

    def ranks(values):
        values, n = sorted(values), len(values)
        return n, values[-(-n // 10) - 1], values[-(-9 * n // 10) - 1]

    found = {r.step: (r.n_errors, r.low_error, r.high_error) for r in error_bounds(frame).collect()}
    assert found == {s: ranks([e for _, t, e in errors if t == s]) for s in (1, 2, 3)}
    forecasts = spark.createDataFrame([("d0", 1, 7.0), ("few", 1, 7.0), ("new", 4, 7.0)], "dish_id string, step int, predicted_demand double")
    rows = {r.dish_id: r for r in add_ranges(forecasts.withColumn("week_start", F.current_date()), frame).collect()}
    for dish, of in (("d0", {"d0"}), ("few", {d for d, *_ in errors})):
        n, low, high = ranks([e for d, t, e in errors if t == 1 and d in of])
        assert (rows[dish].n_errors, rows[dish].low, rows[dish].high) == (n, max(0, 7 + low), max(0, 7 + high))
    assert (rows["new"].n_errors, rows["new"].low, rows["new"].high) == (0, None, None)
