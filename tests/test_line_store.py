"""Sale lines in buckets: joins that leave them where they lie, and deliveries that count once."""

from datetime import datetime, timezone

from menucast.operators.sales import weekly_demand
from menucast.plans.refresh import refresh_weekly, yearly_boundaries
from menucast.sources.line_store import SaleLineStore
from menucast.sources.tables import SalesTables
from menucast.sources.weekly_table import WeeklyDemandTable


def rows(df):
    return sorted(map(str, df.collect()))


def test_tickets_come_to_the_lines(spark, sf0001, tmp_path):
    t = SalesTables(spark, sf0001)
    store = SaleLineStore(spark, "lines_to_join", str(tmp_path / "lines"), buckets=8)
    store.append(t.items.where("id % 3 = 0"), "monday")
    store.append(t.items.where("id % 3 > 0"), "tuesday")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables that are too large to send out
    try:
        joined = weekly_demand(store.read(), t.tickets, t.dishes)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert rows(joined) == rows(weekly_demand(t.items, t.tickets, t.dishes))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # the branch that reads the lines: from its scan up to the join there is no exchange
    lines = plan.splitlines()
    scan = next(i for i, x in enumerate(lines) if "lines_to_join" in x)
    join = max(i for i in range(scan) if "SortMergeJoin" in lines[i])
    assert "SortMergeJoin" in lines[join] and not any("Exchange" in x and "Broadcast" not in x for x in lines[join:scan])


def test_a_repeated_delivery_counts_once_and_the_store_opens_again(spark, sf0001, tmp_path):
    items = SalesTables(spark, sf0001).items
    store = SaleLineStore(spark, "lines_once", str(tmp_path / "lines"), buckets=4)
    for part, name in ((0, "a"), (1, "b"), (0, "a")):
        store.append(items.where(f"id % 2 = {part}"), name)
    assert sorted(store.deliveries()) == ["a", "b"]
    assert rows(store.read()) == rows(items)
    spark.sql("DROP TABLE lines_once")  # an external table's files stay
    assert rows(SaleLineStore(spark, "lines_once", str(tmp_path / "lines"), buckets=4).read()) == rows(items)


def test_refreshes_from_the_store_equal_the_rollup(spark, sf0001, tmp_path):
    t = SalesTables(spark, sf0001)
    store = SaleLineStore(spark, "lines_to_refresh", str(tmp_path / "lines"), buckets=4)
    store.append(t.items, "all")
    table = WeeklyDemandTable(spark, str(tmp_path / "weekly"))
    refresh_weekly(spark, sf0001, table, [datetime(2018, 1, 1, tzinfo=timezone.utc), datetime(2022, 6, 1, tzinfo=timezone.utc)], lines=store.read())
    refresh_weekly(spark, sf0001, table, yearly_boundaries(t.tickets), lines=store.read())
    assert rows(table.read().select("dish_id", "week_start", "y")) == rows(weekly_demand(t.items, t.tickets, t.dishes).select("dish_id", "week_start", "y"))
