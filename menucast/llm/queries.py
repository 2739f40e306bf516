"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from menucast.llm import (decontaminate, exact_dedup, html_text, license_scan, mixing, piece_sampling, simhash, suffix_dedup,
                          toxicity, warc)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model file of a tokenizer folder, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, for training that is robust to tokenisation."""
    return piece_sampling.sample_segmentations(_table(spark, sf_dir, "documents"), piece_model())


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of over 50 words that documents share."""
    return suffix_dedup.repeated_passages(_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document, misspelt ones included."""
    return license_scan.scan_licenses(_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return html_text.extract_text(_table(spark, sf_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link up."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for each distinct text."""
    return exact_dedup.deduplicate_alone(_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as its record in deduplicated WARC archives says."""
    return warc.archive_pages(_table(spark, sf_dir, "pages"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.label_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def benchmark_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents copy, edited copies included."""
    return decontaminate.find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents"))
