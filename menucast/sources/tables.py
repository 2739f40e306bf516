"""Reading the raw tables with their declared schemas.

Tables are Parquet folders or files named after the table under a base path.
Reading with a declared schema keeps the column types fixed whatever the
writer inferred, and lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menucast.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table under ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


class SalesTables:
    """The three sales-side tables under one base path, read lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @property
    def dishes(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "dishes")

    @property
    def tickets(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "sale_tickets")

    @property
    def items(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "sale_items")
