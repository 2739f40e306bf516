"""Whole units dealt to the days of a week."""

from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from menucast.plans.features import prepare_training_period, read_weekly_csv
from menucast.plans.kitchen import daily_prep_plan, split_units


def by_hand(quantity, weights):
    shares = [Fraction(quantity * w, sum(weights)) for w in weights]
    units = [int(s) for s in shares]
    for day in sorted(range(7), key=lambda d: (units[d] - shares[d], d))[:quantity - sum(units)]:
        units[day] += 1
    return units


def test_split_units_by_largest_remainder(spark):
    random = Random(1)
    cases = [(10, [1] * 7), (0, [1] * 7), (5, [0, 0, 3, 0, 0, 0, 0]), (10**12 + 1, [10**15 + d for d in range(7)])]
    cases += [(random.randrange(50), [random.randrange(9) for _ in range(6)] + [1]) for _ in range(200)]
    rows = spark.createDataFrame(cases, "quantity long, weights array<long>").withColumn("weights", F.col("weights").cast("array<decimal(20,0)>"))
    found = rows.select("quantity", F.col("weights").cast("array<long>").alias("w"), split_units(F.col("quantity"), F.col("weights")).alias("days")).collect()
    assert all(r.days == by_hand(r.quantity, r.w) and sum(r.days) == r.quantity for r in found)


def test_a_period_is_exported_and_sees_no_other_sales(spark, sf0001, tmp_path):
    path = str(tmp_path / "weekly")
    table = prepare_training_period(spark, sf0001, "2022-01-01", "2022-06-30", csv_path=path)
    assert table.count() == 0
    weeks = read_weekly_csv(spark, path, "dish_id string, dish_name string, dish_category string, week_start date, y double").agg(
        F.min("week_start").cast("string"), F.max("week_start").cast("string")).first()
    assert "2021-12-27" <= weeks[0] and weeks[1] <= "2022-06-27"


def test_the_prep_plan_reads_stored_weekday_sums(spark, sf0001):
    files = daily_prep_plan(spark, sf0001).inputFiles()
    assert files and not any("sale_items" in f or "sale_tickets" in f for f in files)
