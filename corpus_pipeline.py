"""From crawled documents to packed training sequences, in stages that are written one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.llm import line_dedup, near_duplicates, packing, quality_rules, source_mix
from logalerts.session import stage_table


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars as its texts have become."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop poor documents, and lines that a source's documents share."""
    return counted(quality_rules.clean_documents(docs))


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep a line that many documents have in the first of them only."""
    return counted(line_dedup.without_repeated_lines(docs, keep_first=True))


def new_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until each source has its share."""
    return source_mix.mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.packed_tokens(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near duplicates", new_documents),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the result has a row for each packed piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
