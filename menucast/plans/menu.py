"""Menu planning: dishes bought together, and the first year of dishes not yet sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.functions.columns import clean_label
from menucast.operators import sales as sales_ops
from menucast.plans.demand import WEEKLY_DEMAND_SQL, weekly_demand
from menucast.plans.reports import TICKET_LINES_SQL
from menucast.session import cut_lineage
from menucast.sources.tables import SalesTables

#: Dishes first sold within this many days of the earliest sales were on the menu before.
OPENING_DAYS = 28


def dishes_sold_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of dishes on the same ticket, and how much more often than chance (``lift`` above 1) they meet.

    Tickets with the same dishes are counted together first, so pairs are formed
    once for each distinct set of dishes and not for each ticket. A dish whose
    lines on a ticket add up to no units was not bought there.
    """
    t = SalesTables(spark, base_dir)
    bought = sales_ops.sales_fact(t.items, t.tickets, t.dishes, by=("sale_id",)).groupBy("sale_id", "dish_id").agg(
        F.sum("quantity").alias("units")).where("units > 0")
    sets = cut_lineage(bought.groupBy("sale_id").agg(F.array_sort(F.collect_list("dish_id")).alias("dishes"))
                       .groupBy("dishes").agg(F.count("*").alias("tickets")), "ticket-dishes")
    single = sets.select(F.explode("dishes").alias("dish"), "tickets").groupBy("dish").agg(F.sum("tickets").alias("n"))
    later = sets.select("dishes", "tickets", F.posexplode("dishes").alias("place", "dish_a"))
    pairs = later.select("dish_a", F.explode(F.slice("dishes", F.col("place") + 2, F.size("dishes"))).alias("dish_b"), "tickets")
    both = pairs.groupBy("dish_a", "dish_b").agg(F.sum("tickets").alias("tickets_both"))
    all_tickets = sets.agg(F.sum("tickets").alias("n_all"))
    return (both.join(single.select(F.col("dish").alias("dish_a"), F.col("n").alias("tickets_a")), "dish_a")
            .join(single.select(F.col("dish").alias("dish_b"), F.col("n").alias("tickets_b")), "dish_b")
            .join(F.broadcast(all_tickets), F.lit(True))
            .select("dish_a", "dish_b", "tickets_a", "tickets_b", "tickets_both",
                    (F.col("tickets_both") * F.col("n_all") / (F.col("tickets_a").cast("double") * F.col("tickets_b"))).alias("lift")))


def new_dish_forecasts(spark: SparkSession, base_dir: str, weeks_ahead: int = 52) -> DataFrame:
    """Weekly demand to expect of a new dish, by category and week since its launch.

    It is the mean of the category's earlier launches in the same week of their
    life, or of all launches where the category had none that long ago.
    """
    if not 1 <= weeks_ahead <= 52:
        raise ValueError("weeks_ahead must be from 1 to 52")
    weekly = weekly_demand(spark, base_dir).withColumn("category", clean_label("dish_category"))
    weekly = cut_lineage(weekly.groupBy("dish_id", "category", "week_start").agg(F.sum("y").alias("y")), "weekly-demand")
    span = weekly.agg(F.min("week_start").alias("opening"), F.max("week_start").alias("latest"))
    launches = weekly.groupBy("dish_id").agg(F.min("week_start").alias("launch")).join(F.broadcast(span), F.lit(True)).where(
        F.datediff("launch", "opening") > OPENING_DAYS)
    week_of = lambda day: (F.floor(F.datediff(day, "launch") / 7) + 1).cast("int")
    # weeks without a row count as 0: each launch has all its weeks, and sold ones bring their units
    ages = weekly.select("dish_id", "category").distinct().join(launches, "dish_id").select(
        "category", F.explode(F.sequence(F.lit(1), F.least(week_of("latest"), F.lit(weeks_ahead)))).alias("week_number"),
        F.lit(1).cast("long").alias("launches"), F.lit(0.0).alias("y"))
    sold = weekly.join(launches, "dish_id").select("category", week_of("week_start").alias("week_number"), F.lit(0).cast("long").alias("launches"), "y")
    past = cut_lineage(ages.unionByName(sold.where(F.col("week_number") <= weeks_ahead)).groupBy("category", "week_number").agg(
        F.sum("launches").alias("launches"), F.sum("y").alias("units")), "launches")
    anywhere = past.groupBy("week_number").agg((F.sum("units") / F.sum("launches")).alias("overall"))
    grid = weekly.select("category").distinct().withColumn("week_number", F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))))
    mean = F.coalesce(F.col("units") / F.col("launches"), "overall")
    return grid.join(past, ["category", "week_number"], "left").join(F.broadcast(anywhere), "week_number", "left").select(
        "category", "week_number", F.coalesce("launches", F.lit(0).cast("long")).alias("launches"),
        F.when(mean < 0, 0.0).otherwise(mean).alias("predicted_demand"))


DISHES_SOLD_TOGETHER_SQL = f"""
WITH b AS (SELECT sale_id, dish_id FROM ({TICKET_LINES_SQL}) GROUP BY ALL HAVING SUM(quantity) > 0),
s AS (SELECT dish_id, COUNT(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.dish_id AS dish_a, y.dish_id AS dish_b, COUNT(*) AS n FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.dish_id < y.dish_id GROUP BY ALL)
SELECT dish_a, dish_b, a.n AS tickets_a, c.n AS tickets_b, p.n AS tickets_both,
       p.n * (SELECT COUNT(DISTINCT sale_id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN s a ON a.dish_id = dish_a JOIN s c ON c.dish_id = dish_b
"""

NEW_DISH_FORECASTS_SQL = f"""
WITH w AS (SELECT *, lower(trim(dish_category)) AS category FROM ({WEEKLY_DEMAND_SQL})),
l AS (SELECT dish_id, category, (SELECT MIN(week_start) FROM w) AS opening, MIN(MIN(week_start)) OVER (PARTITION BY dish_id) AS launch
      FROM w GROUP BY dish_id, category),
k AS (SELECT CAST(unnest(range(1, 53)) AS INTEGER) AS week_number),
d AS (SELECT l.category, week_number, COALESCE((SELECT SUM(y) FROM w WHERE w.dish_id = l.dish_id AND w.category = l.category
                                                AND w.week_start = launch + 7 * (week_number - 1)), 0) AS y
      FROM l, k WHERE launch - opening > 28 AND launch + 7 * (week_number - 1) <= (SELECT MAX(week_start) FROM w)),
m AS (SELECT category, week_number, COUNT(*) AS launches, AVG(y) AS mean FROM d GROUP BY ALL),
o AS (SELECT week_number, AVG(y) AS overall FROM d GROUP BY ALL)
SELECT category, week_number, COALESCE(launches, 0) AS launches,
       CASE WHEN COALESCE(mean, overall) < 0 THEN 0 ELSE COALESCE(mean, overall) END AS predicted_demand
FROM (SELECT DISTINCT category FROM w) CROSS JOIN k LEFT JOIN m USING (category, week_number) LEFT JOIN o USING (week_number)
"""
