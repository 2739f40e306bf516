"""Automatic encoding of the model's text columns.

A text column with at most ``max_ohe_cards`` distinct training values (NULL
counting as one) is one-hot encoded; a wider one gets ordinal codes. Levels are
numbered by their position in Unicode code-point order (Spark's binary string
order), unseen values encode as all zeros (one-hot) or -1 (ordinal).

Vocabularies stay DataFrames: ordinal codes are assigned by a distributed
range sort and joined back, so a menu of millions of dishes never passes
through the driver. Only one-hot vocabularies, bounded by ``max_ohe_cards``,
are read back to build column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menucast.config import ForecastConfig
from menucast.operators.common import bounded_broadcast
from menucast.session import cut_lineage

TEXT_COLUMNS = ["dish_id", "dish_name", "dish_category"]


def profile(train: DataFrame, columns=TEXT_COLUMNS, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """One row per text column: distinct levels (NULL is a level) and the chosen encoding."""
    aggs = []
    for c in columns:
        aggs.append((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c))
    one = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("levels")) for c in columns])
    stacked = one.select(F.inline(rows))
    return stacked.select(
        "column_name",
        F.coalesce(F.col("levels"), F.lit(0).cast("long")).alias("levels"),
        F.when(F.coalesce(F.col("levels"), F.lit(0)) <= cfg.max_ohe_cards, F.lit("onehot"))
        .otherwise(F.lit("ordinal")).alias("encoding"),
    )


def sorted_positions(levels: DataFrame, keys=("level",)) -> DataFrame:
    """0-based global position of each distinct row of ``keys`` in sort order, computed in parallel.

    Rows are range-partitioned and sorted within partitions; a row's offset
    inside its partition plus the row count of all earlier partitions is its
    global position. Only one count per partition is combined, in a frame whose
    size is the number of partitions. Strings sort by Unicode code point.
    """
    keys = list(keys)
    ordered = levels.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    tagged = cut_lineage(tagged, "levels")
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("code", (F.coalesce(F.col("_off"), F.lit(0)) + within).cast("long"))
        .drop("_part", "_mono", "_off")
    )


def vocabulary(train: DataFrame, prof: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Fitted code of every non-NULL training level: (column_name, level, code, encoding).

    All text columns are ranked in one distributed sort on (column, level); a
    level's code is its position minus the position of its column's first level.
    """
    enc = {r["column_name"]: r["encoding"] for r in prof.collect()}
    levels = None
    for c in columns:
        part = train.where(F.col(c).isNotNull()).select(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")
        ).distinct()
        levels = part if levels is None else levels.unionByName(part)
    ranked = sorted_positions(levels, ("column_name", "level"))
    firsts = ranked.groupBy("column_name").agg(F.min("code").alias("_first"))
    encodings = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(enc[c]))])
    return ranked.join(F.broadcast(firsts), "column_name").select(
        "column_name",
        "level",
        (F.col("code") - F.col("_first")).cast("int").alias("code"),
        F.element_at(encodings, F.col("column_name")).alias("encoding"),
    )


class EncoderSpec:
    """Encoding of the text columns as numeric feature columns, from a fitted vocabulary."""

    def __init__(self, vocab: DataFrame, columns=TEXT_COLUMNS):
        self.vocab = vocab
        self.columns = list(columns)
        enc = {r["column_name"]: r["encoding"] for r in vocab.select("column_name", "encoding").distinct().collect()}
        self.onehot = [c for c in self.columns if enc.get(c, "onehot") == "onehot"]
        self.ordinal = [c for c in self.columns if enc.get(c) == "ordinal"]
        # One-hot vocabularies hold at most max_ohe_cards levels each.
        oh_rows = vocab.where(F.col("encoding") == "onehot").select("column_name", "level", "code").collect()
        self.levels = {c: [] for c in self.onehot}
        for r in sorted(oh_rows, key=lambda r: (r["column_name"], r["code"])):
            self.levels[r["column_name"]].append(r["level"])

    def onehot_columns(self) -> list[str]:
        return [f"{c}__oh{i}" for c in self.onehot for i in range(len(self.levels[c]))]

    def ordinal_columns(self) -> list[str]:
        return [f"{c}__ord" for c in self.ordinal]

    def feature_columns(self) -> list[str]:
        return self.onehot_columns() + self.ordinal_columns()

    def _codes(self, c: str) -> DataFrame:
        """Level-to-code table of one ordinal column, marked for broadcast when proven small (decided once)."""
        cache = self.__dict__.setdefault("_code_tables", {})
        if c not in cache:
            codes = self.vocab.where(F.col("column_name") == c).select(
                F.col("level").alias(f"_{c}_level"), F.col("code").cast("double").alias(f"{c}__ord")
            )
            cache[c] = bounded_broadcast(codes)
        return cache[c]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the encoded columns; ordinal codes come from joins against the vocabulary."""
        exprs = {}
        for c in self.onehot:
            for i, level in enumerate(self.levels[c]):
                exprs[f"{c}__oh{i}"] = F.when(F.col(c).cast("string") == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
        out = df.withColumns(exprs) if exprs else df
        for c in self.ordinal:
            out = out.join(self._codes(c), F.col(c).cast("string") == F.col(f"_{c}_level"), "left").drop(f"_{c}_level")
            out = out.withColumn(f"{c}__ord", F.coalesce(F.col(f"{c}__ord"), F.lit(-1.0)))
        return out
