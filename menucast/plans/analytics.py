"""Demand analytics over weekly demand, the sales fact and the raw tables.

Every report is a grouped aggregate or a dish-partitioned window; sketches
(``percentile_approx``, ``approx_count_distinct``) keep the per-group state
bounded where exact answers would need the whole group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.functions.columns import clean_label, iso_weekday, quantity_units, utc_date, week_start
from menucast.operators import features as feat
from menucast.operators import sales as sales_ops
from menucast.operators.common import bounded_broadcast
from menucast.plans.demand import QUANTITY_UNITS_SQL, SALES_FACT_SQL, WEEKLY_DEMAND_SQL, weekly_demand
from menucast.plans.features import FEATURED_SQL, WeeklyData
from menucast.session import cut_lineage
from menucast.sources.tables import SalesTables, read_table

DEMAND_CLASS_ADI = 1.32
DEMAND_CLASS_CV2 = 0.49


def category_weekly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly units per cleaned category (trimmed, lower-cased) and how many dishes contributed."""
    w = weekly_demand(spark, base_dir)
    return w.groupBy(clean_label("dish_category").alias("category"), "week_start").agg(
        F.sum("y").alias("y"), F.count_distinct("dish_id").alias("dishes")
    )


def category_seasonal_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly demand level per cleaned category, relative to that category's plain mean of monthly means.

    Categories peak in different seasons (soups in winter, salads and drinks in
    summer), which one factor per month averages away.
    """
    w = weekly_demand(spark, base_dir)
    monthly = w.groupBy(
        clean_label("dish_category").alias("category"), F.month("week_start").cast("int").alias("month")
    ).agg(F.avg("y").alias("mean_y"))
    divisor = F.avg("mean_y").over(Window.partitionBy("category"))
    return monthly.select(
        "category", "month", "mean_y",
        (F.col("mean_y") / F.when(divisor == 0, F.lit(1.0)).otherwise(divisor)).alias("factor"),
    )


def top_dishes_per_week(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling active dishes of each week (ties by dish id).

    The rank filter lets Spark cut each week to ``k`` rows inside every task
    before the shuffle (window group limit), so only ``k`` rows per week and task move.
    """
    w = weekly_demand(spark, base_dir)
    order = Window.partitionBy("week_start").orderBy(F.col("y").desc(), F.col("dish_id").asc())
    return (
        w.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("week_start", F.col("rank").cast("int").alias("rank"), "dish_id", "dish_name", "y")
    )


def demand_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and units per ISO weekday of the sale date, with holiday units and stored-weekday mismatches."""
    fact = sales_ops.sales_fact(*_tables(spark, base_dir)).where(F.col("sale_date").isNotNull())
    wd = iso_weekday("sale_date")
    return fact.groupBy(wd.cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.coalesce(F.sum(F.when(F.col("is_holiday") == F.lit(True), F.col("quantity"))), F.lit(0)).alias(
            "holiday_quantity"
        ),
        F.count_if(F.col("day_of_week").isNull() | (F.col("day_of_week") != wd - 1)).alias("stored_mismatch"),
    )


def _tables(spark: SparkSession, base_dir: str):
    t = SalesTables(spark, base_dir)
    return t.items, t.tickets, t.dishes


def weather_demand_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets, sale days and units of active dishes per cleaned weather label ('unknown' when missing).

    Units are first summed per ticket (partial aggregation on ``sale_id``), then
    joined to tickets, so only one row per ticket reaches the label rollup.
    """
    items, tickets, dishes = _tables(spark, base_dir)
    active = bounded_broadcast(sales_ops.active_dishes(dishes).select(F.col("id").alias("dish_id")))
    per_ticket = (
        items.join(active, "dish_id", "left_semi")
        .groupBy("sale_id")
        .agg(F.sum(quantity_units("quantity")).alias("_units"))
    )
    label = clean_label("weather")
    label = F.when(F.col("weather").isNull() | (label == ""), F.lit("unknown")).otherwise(label)
    t = tickets.select(F.col("id").alias("sale_id"), "sale_date", label.alias("weather"))
    return t.join(per_ticket, "sale_id", "left").groupBy("weather").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("sale_date").alias("days"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("quantity"),
    )


def dish_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dish: span of its weekly series, weeks missing inside it and the longest run of missing weeks."""
    w = weekly_demand(spark, base_dir)
    order = Window.partitionBy("dish_id").orderBy("week_start")
    gap = (F.datediff("week_start", F.lag("week_start").over(order)) / 7 - 1).cast("long")
    return w.withColumn("_gap", gap).groupBy("dish_id").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count(F.lit(1)).alias("weekly_rows"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap"),
    ).select(
        "dish_id", "first_week", "last_week", "weekly_rows",
        ((F.datediff("last_week", "first_week") / 7 + 1) - F.col("weekly_rows")).cast("long").alias("missing_weeks"),
        "longest_gap",
    )


def intermittent_demand_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dish: average demand interval (ADI), squared variation of positive demand, and its class."""
    w = weekly_demand(spark, base_dir)
    pos = F.when(F.col("y") > 0, F.col("y"))
    agg = w.groupBy("dish_id").agg(
        ((F.datediff(F.max("week_start"), F.min("week_start")) / 7) + 1).cast("long").alias("span_weeks"),
        F.count(pos).alias("nonzero"),
        F.stddev_pop(pos).alias("_sd"),
        F.avg(pos).alias("_mean"),
    )
    adi = F.when(F.col("nonzero") > 0, F.col("span_weeks") / F.col("nonzero"))
    cv2 = F.when(F.col("nonzero") > 0, F.pow(F.col("_sd") / F.col("_mean"), 2))
    smooth_interval = F.col("adi") < DEMAND_CLASS_ADI
    steady = F.col("cv2") < DEMAND_CLASS_CV2
    cls = (
        F.when(F.col("adi").isNull() | F.col("cv2").isNull(), F.lit(None).cast("string"))
        .when(smooth_interval & steady, F.lit("smooth"))
        .when(smooth_interval, F.lit("erratic"))
        .when(steady, F.lit("intermittent"))
        .otherwise(F.lit("lumpy"))
    )
    return agg.select("dish_id", "span_weeks", F.col("nonzero").cast("long").alias("nonzero"),
                      adi.alias("adi"), cv2.alias("cv2")).withColumn("demand_class", cls)


def demand_anomalies(spark: SparkSession, base_dir: str, threshold: float = 3.0) -> DataFrame:
    """Weeks whose demand is more than ``threshold`` rolling standard deviations from the 8-row rolling mean."""
    wd = WeeklyData(spark, base_dir)
    base = wd.dataset.withColumn("y", F.coalesce(F.col("y"), F.lit(0.0)))
    rolled = base.withColumns(feat.roll_exprs(wd.cfg))
    dev = F.col("y") - F.col("y_roll_mean_8")
    return rolled.where(
        F.col("y_roll_std_8").isNotNull() & (F.col("y_roll_std_8") > 0)
        & (F.abs(dev) > F.lit(threshold) * F.col("y_roll_std_8"))
    ).select("dish_id", "week_start", "y", "y_roll_mean_8", "y_roll_std_8",
             (dev / F.col("y_roll_std_8")).alias("zscore"))


def late_arrivals_by_week(spark: SparkSession, base_dir: str, late_days: int = 7) -> DataFrame:
    """Per sales week: tickets, tickets recorded more than ``late_days`` days after the sale, longest delay."""
    t = read_table(spark, base_dir, "sale_tickets").where(F.col("sale_date").isNotNull())
    delay = F.datediff(utc_date("recorded_at"), F.col("sale_date"))
    return t.groupBy(week_start("sale_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(delay > late_days).alias("late"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def repeated_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale line ids delivered more than once, with the number of copies and whether all copies agree.

    Copies agree exactly when the smallest row of an id equals its largest one
    (NULLs are equal), so lines are grouped once.
    """
    items = read_table(spark, base_dir, "sale_items")
    row = F.struct(*[c for c in items.columns if c != "id"])
    return items.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).eqNullSafe(F.max(row)).alias("identical")
    ).where(F.col("copies") > 1)


def approx_weekly_demand_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each dish's weekly demand (rank error at most n / accuracy)."""
    w = weekly_demand(spark, base_dir)
    q = F.percentile_approx("y", [0.5, 0.9], accuracy)
    return w.groupBy("dish_id").agg(F.count(F.lit(1)).alias("weekly_rows"), q.alias("_q")).select(
        "dish_id", "weekly_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_distinct_tickets_per_dish_month(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """About how many distinct tickets held each active dish per month (HyperLogLog), with exact line counts."""
    items, tickets, dishes = _tables(spark, base_dir)
    active = bounded_broadcast(sales_ops.active_dishes(dishes).select(F.col("id").alias("dish_id")))
    t = tickets.where(F.col("sale_date").isNotNull()).select(
        F.col("id").alias("sale_id"), F.trunc("sale_date", "month").alias("month")
    )
    lines = items.join(active, "dish_id", "left_semi").select("sale_id", "dish_id").join(t, "sale_id")
    # a sketch takes kilobytes: dealt out by dish and month first, each task holds the sketches of its own groups only
    return lines.repartition("dish_id", "month").groupBy("dish_id", "month").agg(
        F.approx_count_distinct("sale_id", rsd).alias("tickets"), F.count(F.lit(1)).alias("lines")
    )


def approx_hot_dishes(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Dishes on at least ``share`` of all sale lines, from one aggregation pass over the lines.

    Line counts are combined inside each task before the shuffle, so even a dish
    on a third of all lines moves one row per task; the total is the sum of the
    per-dish counts, so the raw lines are read once.
    """
    items = read_table(spark, base_dir, "sale_items")
    counts = items.groupBy("dish_id").agg(F.count(F.lit(1)).alias("lines"))
    counts = cut_lineage(counts, "dish-line-counts")
    total = counts.agg(F.sum("lines").alias("n")).first()["n"] or 0
    if total == 0:
        return counts.select("dish_id", "lines", F.lit(0.0).alias("share")).limit(0)
    return counts.where(F.col("lines") >= F.lit(share * total)).select(
        "dish_id", F.col("lines").cast("long").alias("lines"), (F.col("lines") / F.lit(float(total))).alias("share")
    )


# ---------------------------------------------------------------- SQL statements of the same results

CATEGORY_WEEKLY_DEMAND_SQL = f"""
SELECT lower(trim(dish_category)) AS category, week_start, SUM(y) AS y, COUNT(DISTINCT dish_id) AS dishes
FROM ({WEEKLY_DEMAND_SQL}) GROUP BY 1, 2
"""

CATEGORY_SEASONAL_FACTORS_SQL = f"""
WITH m AS (SELECT lower(trim(dish_category)) AS category, CAST(month(week_start) AS INTEGER) AS month,
                  AVG(y) AS mean_y
           FROM ({WEEKLY_DEMAND_SQL}) GROUP BY 1, 2)
SELECT category, month, mean_y,
       mean_y / CASE WHEN AVG(mean_y) OVER (PARTITION BY category) = 0 THEN 1
                     ELSE AVG(mean_y) OVER (PARTITION BY category) END AS factor
FROM m
"""

TOP_DISHES_PER_WEEK_SQL = f"""
SELECT week_start, CAST(rank AS INTEGER) AS rank, dish_id, dish_name, y FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY week_start ORDER BY y DESC, dish_id ASC) AS rank
  FROM ({WEEKLY_DEMAND_SQL})) WHERE rank <= 5
"""

DEMAND_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(sale_date) AS INTEGER) AS weekday, COUNT(*) AS lines, SUM(quantity) AS quantity,
       COALESCE(SUM(quantity) FILTER (WHERE is_holiday), 0) AS holiday_quantity,
       COUNT(*) FILTER (WHERE day_of_week IS NULL OR day_of_week <> isodow(sale_date) - 1) AS stored_mismatch
FROM ({SALES_FACT_SQL}) WHERE sale_date IS NOT NULL GROUP BY 1
"""

WEATHER_DEMAND_PROFILE_SQL = f"""
WITH q AS (SELECT si.sale_id, SUM({QUANTITY_UNITS_SQL.replace('quantity', 'si.quantity')}) AS units
           FROM sale_items si JOIN dishes d ON si.dish_id = d.id WHERE d.is_active GROUP BY si.sale_id),
t AS (SELECT id, sale_date,
             CASE WHEN weather IS NULL OR trim(weather) = '' THEN 'unknown' ELSE lower(trim(weather)) END AS weather
      FROM sale_tickets)
SELECT t.weather, COUNT(*) AS tickets, COUNT(DISTINCT t.sale_date) AS days,
       CAST(COALESCE(SUM(q.units), 0) AS BIGINT) AS quantity
FROM t LEFT JOIN q ON t.id = q.sale_id GROUP BY t.weather
"""

DISH_GAP_REPORT_SQL = f"""
WITH w AS (SELECT dish_id, week_start,
                  datediff('day', LAG(week_start) OVER (PARTITION BY dish_id ORDER BY week_start), week_start) / 7 - 1
                    AS gap
           FROM ({WEEKLY_DEMAND_SQL}))
SELECT dish_id, MIN(week_start) AS first_week, MAX(week_start) AS last_week, COUNT(*) AS weekly_rows,
       CAST(datediff('day', MIN(week_start), MAX(week_start)) / 7 + 1 - COUNT(*) AS BIGINT) AS missing_weeks,
       CAST(COALESCE(MAX(gap), 0) AS BIGINT) AS longest_gap
FROM w GROUP BY dish_id
"""

INTERMITTENT_DEMAND_CLASSES_SQL = f"""
WITH a AS (
  SELECT dish_id, CAST(datediff('day', MIN(week_start), MAX(week_start)) / 7 + 1 AS BIGINT) AS span_weeks,
         COUNT(*) FILTER (WHERE y > 0) AS nonzero,
         STDDEV_POP(y) FILTER (WHERE y > 0) AS sd, AVG(y) FILTER (WHERE y > 0) AS mean
  FROM ({WEEKLY_DEMAND_SQL}) GROUP BY dish_id),
b AS (SELECT dish_id, span_weeks, nonzero,
             CASE WHEN nonzero > 0 THEN span_weeks / nonzero END AS adi,
             CASE WHEN nonzero > 0 THEN (sd / mean) * (sd / mean) END AS cv2 FROM a)
SELECT *, CASE WHEN adi IS NULL OR cv2 IS NULL THEN NULL
               WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth'
               WHEN adi < 1.32 THEN 'erratic'
               WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS demand_class
FROM b
"""

DEMAND_ANOMALIES_SQL = f"""
SELECT dish_id, week_start, y, y_roll_mean_8, y_roll_std_8, (y - y_roll_mean_8) / y_roll_std_8 AS zscore
FROM ({FEATURED_SQL})
WHERE y_roll_std_8 IS NOT NULL AND y_roll_std_8 > 0 AND abs(y - y_roll_mean_8) > 3 * y_roll_std_8
"""

LATE_ARRIVALS_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, COUNT(*) AS tickets,
       COUNT(*) FILTER (WHERE datediff('day', sale_date, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) > 7) AS late,
       CAST(MAX(datediff('day', sale_date, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE))) AS INTEGER) AS max_delay_days
FROM sale_tickets WHERE sale_date IS NOT NULL GROUP BY 1
"""

REPEATED_SALE_LINES_SQL = """
SELECT id, SUM(n) AS copies, COUNT(*) = 1 AS identical FROM (
  SELECT id, sale_id, dish_id, quantity, COUNT(*) AS n FROM sale_items GROUP BY ALL)
GROUP BY id HAVING SUM(n) > 1
"""

LATE_TICKET_ALERTS_SQL = """
SELECT id, sale_date, recorded_at,
       CAST(datediff('day', sale_date, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS delay_days
FROM sale_tickets
WHERE sale_date IS NOT NULL AND datediff('day', sale_date, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) > 7
"""
