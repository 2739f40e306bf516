"""A stored weekly demand table kept current by merging batches of newly recorded tickets.

Applying a batch writes the merged rows of the months it touches to a new folder
and then appends one commit record that names it. Readers take each month from
the latest commit that holds it, so a stop before the record leaves the table as
it was, and no stored file is ever overwritten.

A batch is known by its source and number: applied again, after a stop or a
replay, it changes nothing. The table assumes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.session import cut_lineage

STORED_SCHEMA = "dish_id string, dish_name string, dish_category string, week_start date, y double, price double"
COMMIT_SCHEMA = "number long, source string, batch long, boundary long, folder string, months array<date>"
KEYS = ["dish_id", "week_start"]


class WeeklyDemandTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def read(self, months: list | None = None) -> DataFrame:
        """Weekly demand: dish, week, labels, units and price; of all months or of the given ones."""
        latest = (self.commits().select("number", "folder", F.explode("months").alias("month"))
                  .groupBy("month").agg(F.max_by("folder", "number").alias("folder")))
        # one row per calendar month
        paths = [f"{self.root}/weekly/{r.folder}/month_start={r.month}" for r in latest.collect() if months is None or r.month in months]
        return self.spark.read.schema(STORED_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], STORED_SCHEMA)

    def last_boundary(self, source: str) -> int | None:
        """The highest boundary (microseconds since 1970) committed for a source."""
        return self.commits().where(F.col("source") == source).agg(F.max("boundary")).first()[0]

    def apply(self, delta: DataFrame, batch: int, boundary: int | None = None, source: str = "refresh") -> None:
        """Add a batch's units for each dish and week (the columns of ``read``) to the table, once."""
        commits = self.commits()
        if not commits.where((F.col("source") == source) & (F.col("batch") == batch)).isEmpty():
            return
        delta = cut_lineage(delta, "weekly-delta")
        months = [r.month for r in delta.select(F.trunc("week_start", "month").alias("month")).distinct().collect()]
        folder = uuid.uuid4().hex
        if months:
            new = delta.select(*KEYS, F.struct("dish_name", "dish_category", "price", "y").alias("new"))
            old = self.read(months).select(*KEYS, F.struct("dish_name", "dish_category", "price", "y").alias("old"))
            kept = F.coalesce("new", "old")
            merged = old.join(new, KEYS, "full_outer").select(
                "dish_id", kept.dish_name.alias("dish_name"), kept.dish_category.alias("dish_category"), "week_start",
                (F.coalesce("old.y", F.lit(0.0)) + F.coalesce("new.y", F.lit(0.0))).alias("y"), kept.price.alias("price"),
                F.trunc("week_start", "month").alias("month_start"))
            merged.repartition("month_start").write.partitionBy("month_start").parquet(f"{self.root}/weekly/{folder}")
        number = (commits.agg(F.max("number")).first()[0] or 0) + 1
        record = self.spark.createDataFrame([(number, source, batch, boundary, folder, months)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
