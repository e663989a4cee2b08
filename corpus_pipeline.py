"""Prepare a corpus for training: filter, remove copies and leaks, and pack.

Each stage takes (spark, documents, folder of the tables) and returns what it keeps, with
the columns of ``documents``; the last returns packed pieces with their token ids. Stages are
written as Parquet and read again, so that a lost executor costs only work of its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, jaccard_join, packing, quality, suffix_dedup
from ledgerloom.llm.queries import read_table, tokenizer_path
from ledgerloom.session import new_run_dir


def _good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that mostly do."""
    return quality.keep_good(docs)


def _one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def _without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the strings that earlier ones hold; those left empty go."""
    kept = suffix_dedup.remove_repeats(docs).where(F.length(F.trim("text")) > 0)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _without_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def _packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", _good_documents),
    ("near copies", _one_of_each_group),
    ("repeated strings", _without_repeats),
    ("benchmark leaks", _without_leaks),
    ("packing", _packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents in ``root``."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
