"""Weekly dataset and feature jobs.

``WeeklyData`` materialises the weekly demand rollup once (in the shared
checkpoint folder) and derives the weekly dataset and training table from it, so
the large sales join runs once however many scalars and stages read it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.config import ForecastConfig
from menucast.operators import encoding as enc
from menucast.operators import evaluation as ev
from menucast.operators import features as feat
from menucast.operators import sales as sales_ops
from menucast.operators import weekly as wk
from menucast.plans.demand import WEEKLY_DEMAND_SQL
from menucast.session import cut_lineage, new_work_folder
from menucast.sources.tables import SalesTables, read_table


class WeeklyData:
    """Weekly demand of one base path and everything derived from it, each built once.

    ``weekly`` may be given (for example the table kept current by the
    incremental refresh), so feature and training jobs start from stored
    dish-weeks instead of joining every sale line again.
    """

    def __init__(self, spark: SparkSession, base_dir: str, cfg: ForecastConfig = ForecastConfig(),
                 weekly: DataFrame | None = None, start_date=None, end_date=None):
        """``start_date`` and ``end_date`` bound the sale dates that count, both inclusive."""
        self.spark = spark
        self.period = start_date, end_date
        self.base_dir = base_dir
        self.cfg = cfg
        self.tables = SalesTables(spark, base_dir)
        if weekly is not None:
            self.__dict__["weekly"] = weekly.select("dish_id", "dish_name", "dish_category", "week_start", "y", "price")

    @cached_property
    def weekly(self) -> DataFrame:
        t = self.tables
        return cut_lineage(sales_ops.weekly_demand(t.items, sales_ops.in_period(t.tickets, *self.period), t.dishes))

    @cached_property
    def _dataset(self) -> tuple[DataFrame, DataFrame]:
        ds, factors = wk.weekly_dataset(self.weekly, self.cfg)
        return cut_lineage(ds), factors

    @property
    def dataset(self) -> DataFrame:
        return self._dataset[0]

    @property
    def factors(self) -> DataFrame:
        return self._dataset[1]

    @cached_property
    def origin(self):
        return self.dataset.agg(F.min("week_start").alias("o")).first()["o"]

    @cached_property
    def training(self) -> DataFrame:
        if self.origin is None:
            raise ValueError("no sale lines: the weekly dataset is empty")
        return cut_lineage(feat.training_table(self.dataset, self.origin, self.cfg))

    @cached_property
    def cutoff(self):
        return ev.split_cutoff(self.training, self.cfg)

    def split(self) -> tuple[DataFrame, DataFrame]:
        if self.cutoff is None:
            raise ValueError("the training table is empty: no dish has enough history")
        labelled = ev.label_split(self.training, self.cutoff)
        train = labelled.where(F.col("split") == "train").drop("split")
        test = labelled.where(F.col("split") == "test").drop("split")
        return train, test


# ---------------------------------------------------------------- SQL statements of the same results

WEEKLY_DATASET_SQL = f"""
WITH wd AS ({WEEKLY_DEMAND_SQL}),
f1 AS (SELECT *, COALESCE(price, AVG(price) OVER (PARTITION BY dish_id)) AS p1 FROM wd),
g AS (SELECT AVG(p1) AS gm FROM f1),
f2 AS (SELECT f1.*, CASE WHEN COALESCE(p1, g.gm) < 0 THEN 0.0 ELSE COALESCE(p1, g.gm) END AS p FROM f1, g),
mm AS (SELECT month(week_start) AS month, AVG(y) AS mean_y FROM wd GROUP BY 1),
mf AS (SELECT month, mean_y / CASE WHEN AVG(mean_y) OVER () = 0 THEN 1 ELSE AVG(mean_y) OVER () END AS factor
       FROM mm)
SELECT dish_id, dish_name, dish_category, week_start, y, p AS price,
       AVG(p) OVER (PARTITION BY dish_id ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
         AS avg_price_last4,
       COALESCE(mf.factor, 1.0) AS seasonal_factor_weekly
FROM f2 LEFT JOIN mf ON month(f2.week_start) = mf.month
"""

MONTHLY_SEASONAL_FACTORS_SQL = f"""
WITH wd AS ({WEEKLY_DEMAND_SQL}),
mm AS (SELECT CAST(month(week_start) AS INTEGER) AS month, AVG(y) AS mean_y FROM wd GROUP BY 1)
SELECT month, mean_y,
       mean_y / CASE WHEN AVG(mean_y) OVER () = 0 THEN 1 ELSE AVG(mean_y) OVER () END AS factor
FROM mm
"""

WEEKLY_PRICE_IMPUTATION_SQL = f"""
SELECT dish_id, week_start, price, avg_price_last4 FROM ({WEEKLY_DATASET_SQL})
"""

LOOKUP_SEASONAL_FACTOR_SQL = """
WITH m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
c AS (SELECT month, arg_max(factor, created_at) AS factor FROM seasonal_factors
      WHERE day_of_week = 0 AND factor IS NOT NULL AND NOT isnan(factor) GROUP BY month)
SELECT m.month, COALESCE(c.factor, 1.0) AS factor, c.factor IS NOT NULL AS found
FROM m LEFT JOIN c ON m.month = c.month
"""

_LAGS_SQL = ",\n".join(
    f"LAG(y, {k}) OVER w AS y_lag_{k}" for k in ForecastConfig().lags
)
_ROLLS_SQL = ",\n".join(
    f"CASE WHEN COUNT(y) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
    f"THEN AVG(y) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS y_roll_mean_{n},\n"
    f"CASE WHEN COUNT(y) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
    f"THEN STDDEV_SAMP(y) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS y_roll_std_{n}"
    for n in ForecastConfig().roll_windows
)

FEATURED_SQL = f"""
WITH ds AS (SELECT dish_id, dish_name, dish_category, week_start, COALESCE(y, 0.0) AS y, price, avg_price_last4,
                   COALESCE(seasonal_factor_weekly, 1.0) AS seasonal_factor_weekly
            FROM ({WEEKLY_DATASET_SQL})),
o AS (SELECT MIN(week_start) AS origin FROM ds)
SELECT ds.*,
       CAST(weekofyear(week_start) AS INTEGER) AS weekofyear,
       CAST(month(week_start) AS INTEGER) AS month,
       CAST(year(week_start) AS INTEGER) AS year,
       CAST(floor(datediff('day', o.origin, week_start) / 7) AS INTEGER) AS week_idx,
       sin(2 * pi() * weekofyear(week_start) / 52.0) AS week_sin,
       cos(2 * pi() * weekofyear(week_start) / 52.0) AS week_cos,
       {_LAGS_SQL},
       {_ROLLS_SQL},
       ROW_NUMBER() OVER w AS rn
FROM ds, o
WINDOW w AS (PARTITION BY dish_id ORDER BY week_start)
"""

TRAINING_TABLE_SQL = f"""
SELECT * EXCLUDE (rn) FROM ({FEATURED_SQL}) WHERE rn > 52
"""

CALENDAR_FEATURES_SQL = f"""
SELECT DISTINCT week_start, weekofyear, month, year, week_idx, week_sin, week_cos FROM ({FEATURED_SQL})
"""

DEMAND_LAGS_SQL = f"""
SELECT dish_id, week_start, y, {", ".join(f"y_lag_{k}" for k in ForecastConfig().lags)} FROM ({FEATURED_SQL})
"""

DEMAND_ROLLING_STATS_SQL = f"""
SELECT dish_id, week_start, {", ".join(feat.roll_columns())} FROM ({FEATURED_SQL})
"""

TRAINING_COVERAGE_SQL = f"""
SELECT dish_id, COUNT(*) AS weekly_rows, GREATEST(COUNT(*) - 52, 0) AS training_rows,
       MIN(week_start) AS first_week, MAX(week_start) AS last_week,
       MIN(CASE WHEN rn = 53 THEN week_start END) AS first_training_week
FROM ({FEATURED_SQL}) GROUP BY dish_id
"""

_SPLIT_SQL = f"""
WITH tt AS ({TRAINING_TABLE_SQL}),
wk AS (SELECT week_start, COUNT(*) AS row_count FROM tt GROUP BY week_start),
n AS (SELECT COUNT(*) AS n FROM wk),
k AS (SELECT CASE WHEN n < 5 THEN GREATEST(1, round_even(0.2 * n, 0))
                  WHEN GREATEST(8, round_even(0.2 * n, 0)) >= n THEN GREATEST(1, n // 3)
                  ELSE GREATEST(8, round_even(0.2 * n, 0)) END AS k FROM n),
ranked AS (SELECT wk.*, ROW_NUMBER() OVER (ORDER BY week_start DESC) AS r FROM wk)
SELECT week_start, CASE WHEN r <= k THEN 'test' ELSE 'train' END AS split, row_count FROM ranked, k
"""

TEMPORAL_SPLIT_SQL = _SPLIT_SQL

_LABELLED_SQL = f"""
SELECT tt.*, s.split FROM ({TRAINING_TABLE_SQL}) tt JOIN ({_SPLIT_SQL}) s USING (week_start)
"""

TARGET_ENCODE_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
te AS (SELECT dish_id, AVG(y) AS te FROM l WHERE split = 'train' GROUP BY dish_id),
g AS (SELECT AVG(y) AS gm FROM l WHERE split = 'train'),
d AS (SELECT dish_id, bool_or(split = 'train') AS in_train FROM l GROUP BY dish_id)
SELECT d.dish_id, d.in_train, COALESCE(te.te, g.gm) AS dish_id_te FROM d LEFT JOIN te USING (dish_id), g
"""


def _metrics_sql(pred: str) -> str:
    return f"""
WITH t AS (SELECT y, {pred} AS p FROM ({_LABELLED_SQL}) WHERE split = 'test'),
pos AS (SELECT y, p FROM t WHERE y > 0),
a AS (SELECT (SELECT COUNT(*) FROM t) AS n_total, COUNT(*) AS n_pos, AVG(abs(y - p)) AS mae,
             sqrt(AVG((y - p) * (y - p))) AS rmse, 100 * AVG(abs(y - p) / (y + 1e-8)) AS mape,
             SUM((y - p) * (y - p)) AS sse, SUM((y - (SELECT AVG(y) FROM pos)) * (y - (SELECT AVG(y) FROM pos))) AS sst
      FROM pos)
SELECT n_total, n_pos,
       CASE WHEN n_pos >= 2 THEN mae END AS mae_pos,
       CASE WHEN n_pos >= 2 THEN rmse END AS rmse_pos,
       CASE WHEN n_pos >= 2 THEN mape END AS mape_pos,
       CASE WHEN n_pos < 2 THEN NULL WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2_pos
FROM a
"""


HOLDOUT_METRICS_NAIVE_SQL = _metrics_sql("y_roll_mean_4")
SEASONAL_NAIVE_METRICS_SQL = _metrics_sql("y_lag_52")


# ---------------------------------------------------------------- jobs


def build_weekly_dataset(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Weekly demand with imputed price, four-row rolling price and the monthly seasonal factor."""
    return WeeklyData(spark, base_dir, start_date=start_date, end_date=end_date).dataset


def weekly_price_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed weekly price and its four-row rolling mean per dish."""
    wd = WeeklyData(spark, base_dir)
    priced = wk.rolling_price(wk.impute_price(wd.weekly))
    return priced.select("dish_id", "week_start", "price", "avg_price_last4")


def monthly_seasonal_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative demand level of each calendar month present in weekly demand."""
    return wk.monthly_factors(WeeklyData(spark, base_dir).weekly)


def lookup_seasonal_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored whole-month factor forecasting uses for each month 1-12 (1.0 when none)."""
    return wk.stored_factor_lookup(spark, read_table(spark, base_dir, "seasonal_factors"))


def _featured(wd: WeeklyData) -> DataFrame:
    base = wd.dataset.withColumn("y", F.coalesce(F.col("y"), F.lit(0.0)))
    return feat.add_lags_and_rolls(feat.add_calendar(base, wd.origin), wd.cfg)


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar and cyclic features of every distinct week in the weekly dataset."""
    wd = WeeklyData(spark, base_dir)
    weeks = wd.dataset.select("week_start").distinct()
    return feat.add_calendar(weeks, wd.origin).select("week_start", *feat.CALENDAR_COLUMNS)


def demand_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand 1, 2, 3, 4, 8, 12, 26 and 52 rows earlier for every weekly row."""
    wd = WeeklyData(spark, base_dir)
    base = wd.dataset.withColumn("y", F.coalesce(F.col("y"), F.lit(0.0)))
    return base.withColumns(feat.lag_exprs(wd.cfg)).select("dish_id", "week_start", "y", *feat.lag_columns(wd.cfg))


def demand_rolling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the previous 4, 8 and 12 rows for every weekly row."""
    wd = WeeklyData(spark, base_dir)
    base = wd.dataset.withColumn("y", F.coalesce(F.col("y"), F.lit(0.0)))
    return base.withColumns(feat.roll_exprs(wd.cfg)).select("dish_id", "week_start", *feat.roll_columns(wd.cfg))


def build_training_table(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Weekly dataset with calendar, lag and rolling features, rows with 52 earlier rows only."""
    return WeeklyData(spark, base_dir, start_date=start_date, end_date=end_date).training


#: The sales period of the data preparation job when none is given.
TRAINING_PERIOD = ("2021-01-01", "2024-06-28")


def prepare_training_period(spark: SparkSession, base_dir: str, start_date=TRAINING_PERIOD[0], end_date=TRAINING_PERIOD[1],
                            csv_path: str | None = None) -> DataFrame:
    """The training table made from one period's sales only; prices and seasonal factors see nothing else.

    Both dates are inclusive, and None leaves a side open. ``build_weekly_dataset``
    returns the period's weekly dataset; ``csv_path`` also exports it.
    """
    wd = WeeklyData(spark, base_dir, start_date=start_date, end_date=end_date)
    if csv_path:
        write_weekly_csv(wd.dataset, csv_path)
    return wd.training


def training_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which dishes reach the training table, with how many rows and from which week."""
    return feat.coverage(WeeklyData(spark, base_dir).dataset)


def temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The common train/test cutoff, as one row per distinct training week."""
    wd = WeeklyData(spark, base_dir)
    return ev.split_summary(wd.training, wd.cfg)


def target_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean training demand per dish, with the overall training mean for dishes without training rows."""
    wd = WeeklyData(spark, base_dir)
    if wd.cutoff is None:
        raise ValueError("the training table is empty")
    return ev.target_encode_report(wd.training, wd.cutoff)


def _naive_metrics(spark: SparkSession, base_dir: str, forecast_col: str) -> DataFrame:
    wd = WeeklyData(spark, base_dir)
    _, test = wd.split()
    return ev.positive_metrics(test.withColumn("p", F.col(forecast_col)), cfg=wd.cfg)


def holdout_metrics_naive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy of 'mean of the previous four weeks', the baseline a model must beat."""
    return _naive_metrics(spark, base_dir, "y_roll_mean_4")


def seasonal_naive_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy of 'same dish 52 rows earlier'."""
    return _naive_metrics(spark, base_dir, "y_lag_52")


def export_weekly_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the weekly dataset as a header-carrying UTF-8 CSV folder ordered by dish and week.

    Nothing is written when the dataset is empty. Returns the CSV read back with
    the dataset's schema.
    """
    out_dir = out_dir or new_work_folder(spark, "weekly-csv")
    ds = WeeklyData(spark, base_dir).dataset
    if ds.isEmpty():
        return ds
    write_weekly_csv(ds, out_dir)
    return read_weekly_csv(spark, out_dir, ds.schema)


def write_weekly_csv(ds: DataFrame, path: str) -> None:
    """Write a weekly dataset as a new CSV folder ordered by dish and week; an existing folder is an error."""
    (
        ds.orderBy("dish_id", "week_start")
        .write.option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_weekly_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported CSV folder: unquoted empty fields are NULL, quoted empty fields are empty text."""
    return (
        spark.read.schema(schema)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


BUILD_WEEKLY_DATASET_SQL = WEEKLY_DATASET_SQL
BUILD_TRAINING_TABLE_SQL = TRAINING_TABLE_SQL
PREPARE_TRAINING_PERIOD_SQL = TRAINING_TABLE_SQL.replace(
    "JOIN sale_tickets t",
    "JOIN (SELECT * FROM sale_tickets WHERE sale_date BETWEEN '{}' AND '{}') t".format(*TRAINING_PERIOD))


# ---------------------------------------------------------------- encoder reports


def profile_categoricals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct levels of each text column in the training split and the encoding it gets."""
    wd = WeeklyData(spark, base_dir)
    train, _ = wd.split()
    return enc.profile(train, cfg=wd.cfg)


def auto_encode_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code of every training level of every text column: one-hot slot or ordinal number."""
    wd = WeeklyData(spark, base_dir)
    train, _ = wd.split()
    return enc.vocabulary(train, enc.profile(train, cfg=wd.cfg))


_TRAIN_SQL = f"SELECT * FROM ({_LABELLED_SQL}) WHERE split = 'train'"

PROFILE_CATEGORICALS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS levels,
       CASE WHEN COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) <= 10 THEN 'onehot'
            ELSE 'ordinal' END AS encoding
FROM ({_TRAIN_SQL})"""
    for c in ("dish_id", "dish_name", "dish_category")
)

AUTO_ENCODE_VOCABULARY_SQL = f"""
WITH p AS ({PROFILE_CATEGORICALS_SQL}),
lv AS ({" UNION ALL ".join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS level FROM ({_TRAIN_SQL}) WHERE {c} IS NOT NULL" for c in ("dish_id", "dish_name", "dish_category"))})
SELECT lv.column_name, lv.level,
       CAST(ROW_NUMBER() OVER (PARTITION BY lv.column_name ORDER BY lv.level) - 1 AS INTEGER) AS code,
       p.encoding
FROM lv JOIN p USING (column_name)
"""
