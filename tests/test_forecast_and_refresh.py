import datetime as dt

import pytest
from pyspark.sql import functions as F
from menucast.operators import sales as sales_ops
from menucast.operators.features import lag_exprs, roll_exprs
from menucast.plans import demand, refresh
from menucast.sources.tables import SalesTables
from menucast.sources.weekly_table import WeeklyDemandTable
from frames import assert_frames_match, duck

HISTORY_SCHEMA = "dish_id string, dish_name string, dish_category string, week_start date, y double, price double"


def test_refresh_resumes_after_a_stop_without_double_counting(spark, sf0001, tmp_path):
    table = WeeklyDemandTable(spark, str(tmp_path / "weekly"))
    t = SalesTables(spark, sf0001)
    bounds = refresh.yearly_boundaries(t.tickets)
    assert refresh.refresh_weekly(spark, sf0001, table, bounds, stop_after=3) == 3
    # a batch applied again (as after a stop mid-commit) must not count twice
    done = table.last_boundary(refresh.SOURCE)
    table.apply(sales_ops.weekly_demand(t.items, t.tickets, t.dishes), done, done)
    refresh.refresh_weekly(spark, sf0001, table, bounds)
    assert_frames_match(table.read(), duck(sf0001, demand.WEEKLY_DEMAND_SQL))


@pytest.mark.parametrize("explicit", [False, True])
def test_refresh_takes_tickets_that_arrive_later(spark, sf0001, tmp_path, explicit):
    base = str(tmp_path / "base")
    t = SalesTables(spark, sf0001)
    t.items.write.parquet(f"{base}/sale_items.parquet")
    t.dishes.write.parquet(f"{base}/dishes.parquet")
    moment = lambda *day: dt.datetime(*day, tzinfo=dt.timezone.utc)
    for late, first, last in ((False, moment(2018, 1, 1), moment(2024, 7, 1)), (True, moment(2024, 7, 1), moment(2027, 1, 1))):
        part = t.tickets.where((F.col("recorded_at") >= F.lit(moment(2024, 7, 1))) == F.lit(late))
        part.write.mode("append").parquet(f"{base}/sale_tickets.parquet")
        found = refresh.incremental_weekly_refresh(spark, base, str(tmp_path / "table"), [first, last] if explicit else None)
    assert_frames_match(found, duck(sf0001, demand.WEEKLY_DEMAND_SQL))


def test_table_survives_stops_and_new_batch_numbers(spark, tmp_path, monkeypatch):
    table = WeeklyDemandTable(spark, str(tmp_path / "weekly"))
    week = [("d", "Dish", "main", dt.date(2024, 1, 1), 5.0, 2.0)]
    delta = spark.createDataFrame(week, "dish_id string, dish_name string, dish_category string, week_start date, y double, price double")
    units = lambda: [r.y for r in table.read().collect()]
    table.apply(delta, 0, source="a")
    table.apply(delta, 0, source="a")
    assert units() == [5.0]
    with monkeypatch.context() as broken:  # a stop after the rows are written and before they are committed
        broken.setattr(spark, "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.apply(delta, 1, source="a")
    assert units() == [5.0]
    table.apply(delta, 1, source="a")
    table.apply(delta, 0, source="b")
    assert units() == [15.0]


def _stage(spark, sf_dir, folder, parts, which):
    tickets = SalesTables(spark, sf_dir).tickets
    epoch = F.unix_micros("recorded_at")
    cuts = tickets.select(epoch.cast("double").alias("e")).approxQuantile("e", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    for i in which:
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (epoch > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (epoch <= F.lit(bounds[i + 1]))
        tickets.where(cond).coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")


def test_features_from_a_stored_weekly_table_match(spark, sf0001, tmp_path):
    from menucast.plans.features import WeeklyData

    table = WeeklyDemandTable(spark, str(tmp_path / "weekly"))
    refresh.refresh_weekly(spark, sf0001, table, refresh.yearly_boundaries(SalesTables(spark, sf0001).tickets))
    from_table = WeeklyData(spark, sf0001, weekly=table.read()).training
    from_lines = WeeklyData(spark, sf0001).training
    assert_frames_match(from_table, from_lines.toPandas())
