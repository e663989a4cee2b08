"""Jobs over the tables of a corpus folder, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, hyperminhash, jaccard_join, licenses, packing, quality, resharding, suffix_dedup, token_counts
from ledgerloom.session import new_run_dir
from ledgerloom.sources.tables import source_path

SHARDS = 16


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(root, name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of each document, by its smallest doc_id."""
    return jaccard_join.similar_groups(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of each document."""
    judged = quality.judge_documents(read_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Even out the bytes of 16 shards that documents were dealt to by the hash of their id.

    Shards that change are written below the shared folder, with all columns of their
    documents, and described as their files hold them.
    """
    old_shard = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SHARDS)).cast("int")
    text = F.coalesce("text", F.lit(""))
    described = [F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), old_shard.alias("old_shard")]
    # Ids may repeat or be null; the place in the source tells rows apart.
    place = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    docs = read_table(spark, root, "documents")
    layout = resharding.reshard(docs.select(*described, *place).drop("text_crc32"), SHARDS).drop("doc_id", "size")
    placed = docs.select("*", *place).join(layout, ["_file", "_row"]).drop("_file", "_row")
    folder = new_run_dir(spark, "shards")
    changed = resharding.write_changed_shards(placed, folder)
    out = placed.where(~F.col("shard").isin(changed)).select(*described, "shard", "slot")
    if changed:
        stored = spark.read.parquet(folder).select(*described, "shard", "slot")
        out = stored if len(changed) == SHARDS else stored.unionByName(out)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the word runs that show it."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 2048 tokens."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    return suffix_dedup.removal_digest(read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in documents."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of each document by word pairs, and the one to keep."""
    return hyperminhash.near_copies(read_table(spark, root, "documents"))
