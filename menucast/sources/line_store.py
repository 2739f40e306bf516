"""Sale lines stored for joining: a table bucketed and sorted by ticket.

Lines are by far the largest table, and each refresh joins them to the tickets
that are new. In this store they lie in buckets of ``sale_id``, so the join
moves the tickets to the lines and never the lines.

A delivery of lines is a partition of the table. Appending one again, after a
stop or a repeated delivery, replaces it, so no line is stored twice.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from menucast.sources.schemas import SALE_ITEMS


class SaleLineStore:
    """``buckets`` should be at least the number of shuffle partitions; it can't be changed later."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        """Open the store under ``path``, or create it there. ``name`` is the table's name in this session."""
        self.spark, self.name, self.buckets = spark, name, buckets
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALE_ITEMS.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, delivery STRING) USING parquet PARTITIONED BY (delivery) "
                  f"CLUSTERED BY (sale_id) SORTED BY (sale_id) INTO {buckets} BUCKETS LOCATION '{path}'")
        try:
            spark.read.schema(SALE_ITEMS).parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            spark.sql(f"MSCK REPAIR TABLE {name}")  # finds the deliveries of earlier sessions

    def read(self) -> DataFrame:
        """All sale lines, with the columns of the raw table."""
        return self.spark.table(self.name).select(*SALE_ITEMS.fieldNames())

    def deliveries(self) -> list[str]:
        return [r.delivery for r in self.spark.table(self.name).select("delivery").distinct().collect()]

    def append(self, lines: DataFrame, delivery: str) -> None:
        """Store ``lines`` as one delivery, in place of an earlier one of that name."""
        if not re.fullmatch(r"[\w.-]+", delivery):
            raise ValueError(f"a delivery's name has letters, digits, '.', '_' and '-' only, not {delivery!r}")
        dealt = lines.select(*SALE_ITEMS.fieldNames()).repartition(self.buckets, "sale_id").sortWithinPartitions("sale_id")
        dealt.createOrReplaceTempView(view := f"{self.name}_delivery")
        self.spark.sql(f"INSERT OVERWRITE {self.name} PARTITION (delivery = '{delivery}') SELECT * FROM {view}")
        self.spark.catalog.dropTempView(view)
