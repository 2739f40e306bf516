"""Hot keys, repeated rows and the two-table quarantine write, on small built tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from menucast.operators import sales as sales_ops
from menucast.plans import demand
from menucast.sources.schemas import DISHES, SALE_ITEMS, SALE_TICKETS

UTC = dt.timezone.utc


def _tables(spark, tmp_path):
    # made-up menu and tickets: one hot dish on a third of the lines, repeated line copies,
    # an orphan line, an inactive dish, a NULL category, unreadable and fractional quantities
    dishes = spark.createDataFrame([
        ("hot", "Burger", "main", 10.0, True),
        ("d1", "Soup", "soup", float("nan"), True),
        ("d2", "Cake", None, 5.0, True),
        ("d3", "Tea", "drink", 2.0, False),
        ("d4", "Fries", "side", -1.0, None),
    ], DISHES)
    tickets = []
    items = []
    line = 0
    for i in range(60):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        tickets.append((f"t{i}", day if i != 7 else None, day.weekday() if day else None, False, False, "sunny",
                        dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=i)))
        for dish, qty in (("hot", "2"), ("hot", " 1.9"), ("d1", "x"), ("d2", "3"), ("d3", "1"), ("hot", "1e1")):
            line += 1
            items.append((line, f"t{i}", dish, qty))
    items += [items[0], items[0], (9999, "missing-ticket", "hot", "4"), (10000, "t1", "nope", "1")]
    base = str(tmp_path / "tables")
    spark.createDataFrame(dishes.collect(), DISHES).write.parquet(f"{base}/dishes.parquet")
    spark.createDataFrame(tickets, SALE_TICKETS).write.parquet(f"{base}/sale_tickets.parquet")
    spark.createDataFrame(items, SALE_ITEMS).write.parquet(f"{base}/sale_items.parquet")
    return base


def test_hot_dish_weekly_totals_and_plan(spark, tmp_path):
    base = _tables(spark, tmp_path)
    weekly = demand.weekly_demand(spark, base)
    got = {(r.dish_id, r.week_start): r.y for r in weekly.collect()}
    # week of 2024-01-01: seven tickets, each with hot lines 2 + 1 + 10, plus two extra copies of line 1 (2 each)
    assert got[("hot", dt.date(2024, 1, 1))] == 7 * 13 + 2 * 2
    # the ticket with a NULL date (2024-01-08) is dropped from its week
    assert got[("hot", dt.date(2024, 1, 8))] == 6 * 13
    assert {d for d, _ in got} == {"hot", "d1"}
    assert all(v == 0.0 for (d, _), v in got.items() if d == "d1")
    plan = weekly._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_quarantine_keeps_failed_and_clean_lines(spark, tmp_path):
    base = _tables(spark, tmp_path)
    out = str(tmp_path / "out")
    quarantine = demand.quarantine_sale_lines(spark, base, out)
    reasons = {}
    for r in quarantine.collect():
        reasons[r.reason] = reasons.get(r.reason, 0) + 1
    assert reasons == {"orphan_sale": 1, "orphan_dish": 1, "null_sale_date": 6, "bad_quantity": 59}
    clean = demand.clean_sale_lines(spark, base, out)
    total = spark.read.parquet(f"{base}/sale_items.parquet").count()
    assert clean.count() + quarantine.count() == total
    assert clean.where(F.col("dish_id") == "d3").count() == 59


def test_quarantine_without_sale_lines(spark, tmp_path):
    base, empty = _tables(spark, tmp_path), str(tmp_path / "empty")
    for name in ("sale_items", "sale_tickets", "dishes"):
        rows = spark.read.parquet(f"{base}/{name}.parquet")
        (rows.limit(0) if name == "sale_items" else rows).write.parquet(f"{empty}/{name}.parquet")
    assert demand.quarantine_sale_lines(spark, empty, str(tmp_path / "out")).count() == 0
    assert demand.clean_sale_lines(spark, empty, str(tmp_path / "out")).count() == 0


def test_history_keeps_fractions(spark, tmp_path):
    base = _tables(spark, tmp_path)
    t_items = spark.read.parquet(f"{base}/sale_items.parquet")
    t_tickets = spark.read.parquet(f"{base}/sale_tickets.parquet")
    t_dishes = spark.read.parquet(f"{base}/dishes.parquet")
    hist = {(r.dish_id, r.week_start): r.y for r in sales_ops.dish_history(t_items, t_tickets, t_dishes).collect()}
    assert hist[("hot", dt.date(2024, 1, 8))] == 6 * (2 + 1.9 + 10)
