"""Kitchen and menu reports: daily preparation from stored forecasts, and demand around price changes.

Sale lines collapse to one row per dish and day before anything else happens,
so each later step works on data bounded by the menu and the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.functions.columns import week_start
from menucast.operators import registry as reg
from menucast.operators.prices import with_price_in_force
from menucast.operators import sales as sales_ops
from menucast.plans.demand import SALES_FACT_SQL
from menucast.plans.registry import ACTIVE_MODEL_SQL, DEDUPE_STORED_PREDICTIONS_SQL, dedupe_stored_predictions
from menucast.session import cut_lineage
from menucast.sources.tables import SalesTables, read_table

#: Smaller differences between weekly mean prices come from rounding, not from the menu.
PRICE_STEP = 1e-6
WHOLE = "decimal(20,0)"


def _daily_sales(t: SalesTables) -> DataFrame:
    """Lines and units per active dish and sale date."""
    fact = sales_ops.sales_fact(t.items, t.tickets, t.dishes).where(F.col("sale_date").isNotNull())
    return fact.groupBy("dish_id", "dish_name", "dish_category", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))


def _weekday_weights(sums: list[Column]) -> Column:
    """Weights of Monday to Sunday, negative sums read as 0; NULL when all are 0."""
    weights = F.array(*[F.greatest(F.coalesce(s, F.lit(0)), F.lit(0)).cast(WHOLE) for s in sums])
    return F.when(F.exists(weights, lambda w: w > 0), weights)


def split_units(quantity: Column, weights: Column) -> Column:
    """``quantity`` whole units dealt to days in proportion to ``weights``, by largest remainder.

    Units that are left after rounding down go to the days with the largest
    fractions, the earlier day first on ties, so the days add up to ``quantity``.
    """
    total = F.aggregate(weights, F.lit(0).cast("decimal(38,0)"), lambda a, w: (a + w).cast("decimal(38,0)"))

    def share(w: Column, day: Column) -> Column:
        units = (w * quantity.cast(WHOLE)).cast("decimal(38,0)")
        rest = (units % total).cast("decimal(38,0)")
        return F.struct(((units - rest) / total).cast("long").alias("whole"), (-rest).alias("rest"), day.alias("day"))

    shares = F.transform(weights, share)
    left = quantity - F.aggregate(shares, F.lit(0).cast("long"), lambda a, s: a + s["whole"])
    order = F.array_sort(F.transform(shares, lambda s: F.struct(s["rest"], s["day"])))
    extra = F.transform(F.filter(order, lambda _, i: i < left), lambda s: s["day"])
    return F.transform(shares, lambda s: s["whole"] + F.array_contains(extra, s["day"]).cast("long"))


def daily_prep_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active model's stored weekly forecasts as whole units to prepare per dish and day.

    A week is dealt to its days as the dish sold by weekday so far; dishes without
    sales follow all dishes together, and seven equal days if nothing was sold.
    """
    t = SalesTables(spark, base_dir)
    weekday = F.weekday("sale_date")
    by_day = [F.sum(F.when(weekday == d, F.col("quantity"))).alias(f"d{d}") for d in range(7)]
    fact = sales_ops.sales_fact(t.items, t.tickets, t.dishes).where(F.col("sale_date").isNotNull())
    sums = cut_lineage(fact.groupBy("dish_id").agg(*by_day), "weekday-sales")  # read for all dishes together and for each
    names = [F.col(f"d{d}") for d in range(7)]
    overall = sums.agg(*[F.sum(c).alias(f"d{d}") for d, c in enumerate(names)]).select(_weekday_weights(names).alias("w"))
    everywhere = overall.first()["w"] or [1] * 7
    chosen = reg.active_model(read_table(spark, base_dir, "ml_models")).select("model_id")
    dishes = sales_ops.active_dishes(t.dishes).select(F.col("id").alias("dish_id"), F.col("name").alias("dish_name"))
    forecasts = dedupe_stored_predictions(spark, base_dir).join(F.broadcast(chosen), "model_id", "left_semi")
    own = sums.select("dish_id", _weekday_weights(names).alias("own"))
    fallback = F.array(*[F.lit(int(w)).cast(WHOLE) for w in everywhere])
    # the forecast's seven days start at any weekday: turn the weights so that its first day comes first
    first = F.weekday("predicted_date")
    turned = F.concat(F.slice("weights", first + 1, 7 - first), F.slice("weights", F.lit(1), first))
    quantity = F.greatest(F.coalesce(F.col("predicted_quantity"), F.lit(0)), F.lit(0)).cast("long")
    return (
        forecasts.join(dishes, "dish_id").join(own, "dish_id", "left")
        .withColumn("weights", F.coalesce("own", fallback))
        .withColumn("weights", turned)
        .select("dish_id", "dish_name", "predicted_date", F.posexplode(split_units(quantity, F.col("weights"))).alias("day", "quantity"))
        .select("dish_id", "dish_name", "predicted_date", F.date_add("predicted_date", F.col("day")).alias("plan_date"), "quantity")
    )


def price_change_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks whose mean line price differs from the dish's last priced week, with demand in both.

    Each day takes the newest menu price on or before it. Days and price entries
    of a dish are read in one ordered pass, so no day meets every price.
    """
    days = _daily_sales(SalesTables(spark, base_dir)).where("dish_name is not null and dish_category is not null")
    days = days.select("dish_id", F.col("sale_date").alias("day"), "lines", "units")
    priced = with_price_in_force(days, read_table(spark, base_dir, "dish_prices"))
    weeks = priced.groupBy("dish_id", week_start("day").alias("week_start")).agg(
        (F.sum(F.col("price") * F.col("lines")) / F.sum(F.when(F.col("price").isNotNull(), F.col("lines")))).alias("price"),
        F.sum("units").cast("double").alias("y"),
    ).where(F.col("price").isNotNull())
    by_week = Window.partitionBy("dish_id").orderBy("week_start")
    before = weeks.withColumns({"previous_price": F.lag("price").over(by_week), "previous_y": F.lag("y").over(by_week)})
    return before.where(F.abs(F.col("price") - F.col("previous_price")) > PRICE_STEP).select(
        "dish_id", "week_start", "previous_price", "price",
        F.when(F.col("previous_price") != 0, F.col("price") / F.col("previous_price") - 1).alias("change"),
        "previous_y", "y",
    )


DAILY_PREP_PLAN_SQL = f"""
WITH s AS (SELECT dish_id, isodow(sale_date) AS wd, SUM(quantity) AS q FROM ({SALES_FACT_SQL}) WHERE sale_date IS NOT NULL GROUP BY ALL),
alls AS (SELECT wd, GREATEST(SUM(q), 0) AS q FROM s GROUP BY wd),
f AS (SELECT p.dish_id, d.name AS dish_name, p.predicted_date, GREATEST(p.predicted_quantity, 0) AS total
      FROM ({DEDUPE_STORED_PREDICTIONS_SQL}) p JOIN ({ACTIVE_MODEL_SQL}) m USING (model_id) JOIN dishes d ON d.id = p.dish_id AND d.is_active),
days AS (SELECT f.*, CAST(predicted_date + CAST(i AS INTEGER) AS DATE) AS plan_date FROM f, range(7) r(i)),
w AS (SELECT days.*, GREATEST(COALESCE(s.q, 0), 0) AS own, COALESCE(alls.q, 0) AS every
      FROM days LEFT JOIN s ON s.dish_id = days.dish_id AND s.wd = isodow(plan_date) LEFT JOIN alls ON alls.wd = isodow(plan_date)),
v AS (SELECT *, CAST(CASE WHEN SUM(own) OVER k > 0 THEN own WHEN SUM(every) OVER k > 0 THEN every ELSE 1 END AS HUGEINT) AS weight
      FROM w WINDOW k AS (PARTITION BY dish_id, predicted_date)),
x AS (SELECT *, total * weight AS part, CAST(SUM(weight) OVER (PARTITION BY dish_id, predicted_date) AS HUGEINT) AS whole FROM v),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dish_id, predicted_date ORDER BY part % whole DESC, plan_date) AS place,
             total - SUM(part // whole) OVER (PARTITION BY dish_id, predicted_date) AS remaining FROM x)
SELECT dish_id, dish_name, predicted_date, plan_date,
       CAST(part // whole + CASE WHEN place <= remaining THEN 1 ELSE 0 END AS BIGINT) AS quantity
FROM r
"""

PRICE_CHANGE_WEEKS_SQL = f"""
WITH p AS (SELECT dish_id, valid_from, arg_max(price, id) AS price FROM dish_prices WHERE isfinite(price) GROUP BY ALL),
l AS (SELECT f.dish_id, f.sale_date, f.quantity, p.price
      FROM (SELECT * FROM ({SALES_FACT_SQL}) WHERE sale_date IS NOT NULL AND dish_name IS NOT NULL AND dish_category IS NOT NULL) f
      ASOF LEFT JOIN p ON f.dish_id = p.dish_id AND f.sale_date >= p.valid_from),
w AS (SELECT dish_id, CAST(date_trunc('week', sale_date) AS DATE) AS week_start, AVG(price) AS price, CAST(SUM(quantity) AS DOUBLE) AS y
      FROM l GROUP BY ALL HAVING AVG(price) IS NOT NULL),
b AS (SELECT *, LAG(price) OVER k AS previous_price, LAG(y) OVER k AS previous_y FROM w WINDOW k AS (PARTITION BY dish_id ORDER BY week_start))
SELECT dish_id, week_start, previous_price, price, CASE WHEN previous_price <> 0 THEN price / previous_price - 1 END AS change, previous_y, y
FROM b WHERE abs(price - previous_price) > 0.000001
"""
