"""A pipeline that turns raw documents into tokenised training text.

Every stage works on all that the one before it kept. The filters return the
columns of documents; the last stage returns sampled segmentations. A folder of
tables (documents, labels, benchmark) is the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from menucast.llm import decontaminate, exact_dedup, piece_sampling, simhash, toxicity
from menucast.llm.common import spread_join
from menucast.llm.queries import piece_model
from menucast.session import cut_lineage


def _numbered(docs: DataFrame) -> DataFrame:
    """(doc, row): the rows of stored ``docs`` with a number that follows from their file and their place in it.

    Ids may be missing or repeat; these numbers stand for the rows while a filter
    decides. Texts are neither copied nor moved for them. Rows that are not read
    from files are stored first.
    """
    place = (F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    try:
        rows = docs.select(F.struct("*").alias("doc"), *place)
    except AnalysisException:
        rows = cut_lineage(docs, "rows").select(F.struct("*").alias("doc"), *place)
    files = rows.select("file").distinct()  # one row for each file, so it can be numbered and sent out whole
    files = cut_lineage(files.coalesce(1).sortWithinPartitions("file").withColumn("number", F.monotonically_increasing_id()), "files")
    return rows.join(F.broadcast(files), "file").select("doc", (F.shiftleft("number", 36) + F.col("place")).alias("row"))


def _texts(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with the number as doc_id."""
    return rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Numbered rows less those whose number is a doc_id in ``rejected``, which is stored and small beside the texts."""
    rejected = cut_lineage(rejected.select(F.col("doc_id").alias("row")).distinct(), "rejected")
    return rows.join(rejected, "row", "left_anti").select("doc.*")


def _later_copies(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Of ``groups`` (doc_id, first: row numbers), all rows but the one with the smallest id in each; rows without an id come last."""
    ids = rows.select(F.col("row").alias("doc_id"), F.col("doc.doc_id").alias("id"))
    copies = cut_lineage(groups.join(ids, "doc_id").select("doc_id", "first", F.struct(F.isnull("id").alias("lacks"), "id", "doc_id").alias("order")), "copies")
    best = cut_lineage(copies.groupBy("first").agg(F.min("order").alias("best"), F.count("*").alias("size")), "copies")
    return spread_join(copies, best.where("size > 1"), "first", "size").where("doc_id <> best.doc_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic.

    Null and empty texts get the model's base rate and stay; long texts are read
    whole; repeated rows are judged alike. Without labels all documents stay.
    """
    rows = _numbered(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity(toxicity.labelled_texts(rows.select("doc.doc_id", "doc.text"), labels))
    return _without(rows, toxicity.score_toxicity(_texts(rows), model).where("score > 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text, the one with the smallest id.

    Null texts equal empty ones, so one of them all stays. Texts that differ in
    white space alone are equal. Of rows that repeat an id and a text, one stays.
    """
    rows = _numbered(docs)
    return _without(rows, _later_copies(rows, exact_dedup.deduplicate_alone(_texts(rows)).where("group_size > 1").select("doc_id", F.col("keep_id").alias("first"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id. Texts without words are one group."""
    rows = _numbered(docs)
    return _without(rows, _later_copies(rows, simhash.near_duplicates(_texts(rows)).select("doc_id", F.col("component_id").alias("first"))))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that copy no benchmark item. Null and empty texts copy none and stay; an empty benchmark rejects nothing."""
    rows = _numbered(docs)
    return _without(rows, decontaminate.find_contamination(_texts(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def sample_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of each document that is left, one row each; null and empty texts have no pieces."""
    return piece_sampling.sample_segmentations(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("segmentation", sample_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each one's result stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), "pipeline")
    return docs
