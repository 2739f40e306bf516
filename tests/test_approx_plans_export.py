import math

import pytest
from pyspark.sql import functions as F

from menucast.plans import analytics, demand, features
from frames import duck


def test_approx_quantiles_are_within_rank_tolerance(spark, odd):
    got = {r.dish_id: r for r in analytics.approx_weekly_demand_quantiles(spark, odd).collect()}
    weekly = duck(odd, demand.WEEKLY_DEMAND_SQL)
    for dish, grp in weekly.groupby("dish_id"):
        ys = sorted(grp["y"])
        n = len(ys)
        r = got[dish]
        assert r.weekly_rows == n
        for q, val in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ys) if v == val]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_distinct_tickets(spark, odd):
    got = analytics.approx_distinct_tickets_per_dish_month(spark, odd).toPandas()
    exact = duck(odd, """
        SELECT si.dish_id, CAST(date_trunc('month', t.sale_date) AS DATE) AS month,
               COUNT(DISTINCT si.sale_id) AS tickets, COUNT(*) AS lines
        FROM sale_items si JOIN sale_tickets t ON si.sale_id = t.id JOIN dishes d ON si.dish_id = d.id
        WHERE d.is_active AND t.sale_date IS NOT NULL GROUP BY 1, 2""")
    got["month"] = got["month"].astype(str)
    exact["month"] = exact["month"].astype(str).str[:10]
    m = got.merge(exact, on=["dish_id", "month"], suffixes=("", "_exact"))
    assert len(m) == len(exact) == len(got)
    assert (m["lines"] == m["lines_exact"]).all()
    close = (abs(m["tickets"] - m["tickets_exact"]) <= 0.05 * m["tickets_exact"]).mean()
    assert close >= 0.95


def test_sketches_are_made_after_dealing_lines_out(spark, sf0001):
    # sketches made before the exchange would be one for each dish and month in every task
    plan = _plan(analytics.approx_distinct_tickets_per_dish_month(spark, sf0001))
    assert plan.rindex("approx_count_distinct") < plan.index("Exchange")


def test_hot_dishes(spark, odd):
    got = {r.dish_id: r for r in analytics.approx_hot_dishes(spark, odd).collect()}
    exact = duck(odd, "SELECT dish_id, COUNT(*) AS n, SUM(COUNT(*)) OVER () AS total FROM sale_items GROUP BY 1")
    total = int(exact["total"].iloc[0])
    for dish, n in zip(exact["dish_id"], exact["n"]):
        if n >= 0.01 * total:
            assert dish in got and abs(got[dish].lines - n) <= 0.001 * total
            assert got[dish].share == pytest.approx(got[dish].lines / total)
        if n < 0.009 * total:
            assert dish not in got


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_plans_stay_in_the_jvm_and_push_filters(spark, sf0001):
    fact = demand.sales_fact(spark, sf0001, "2020-01-01", "2020-12-31")
    plan = _plan(fact)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2020-01-01)" in plan
    weekly_plan = _plan(demand.weekly_demand(spark, sf0001))
    # partial aggregation before the shuffle on (dish_id, week_start)
    assert weekly_plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<id:bigint,sale_id:string" not in weekly_plan


def test_feature_windows_share_one_exchange(spark, sf0001):
    wd = features.WeeklyData(spark, sf0001)
    plan = _plan(features._featured(wd))
    assert plan.count("Exchange hashpartitioning(dish_id") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_csv_export_round_trip_keeps_awkward_text(spark, tmp_path):
    # made-up dish names with separators, quotes, line breaks and padding
    rows = [("a", 'Fish, "chips"', " main ", "2024-01-01", 1.0, None, None, 1.0),
            ("b", "Line\nbreak", None, "2024-01-08", 0.0, 2.5, 2.5, 0.9),
            ("c", "", "soup", "2024-01-15", -1.0, 3.0, 3.0, 1.1)]
    schema = ("dish_id string, dish_name string, dish_category string, week_start string, y double, price double, "
              "avg_price_last4 double, seasonal_factor_weekly double")
    df = spark.createDataFrame(rows, schema).withColumn("week_start", F.to_date("week_start"))
    path = str(tmp_path / "csv")
    (df.orderBy("dish_id", "week_start").write.option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = features.read_weekly_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


PLAN_JOBS = [
    (demand, "weekly_demand"), (demand, "dish_history"), (demand, "sales_fact"),
    (features, "build_weekly_dataset"), (features, "build_training_table"), (features, "temporal_split"),
    (features, "target_encode"), (features, "holdout_metrics_naive"), (features, "auto_encode_vocabulary"),
    (analytics, "category_weekly_demand"), (analytics, "top_dishes_per_week"), (analytics, "weather_demand_profile"),
    (analytics, "dish_gap_report"), (analytics, "demand_anomalies"), (analytics, "repeated_sale_lines"),
    (analytics, "approx_distinct_tickets_per_dish_month"),
]


@pytest.mark.parametrize("module,name", PLAN_JOBS, ids=[n for _, n in PLAN_JOBS])
def test_job_plans_have_no_pairs_or_python(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                      "FlatMapGroupsInPandas", "MapInPandas"):
        assert forbidden not in plan, forbidden
