"""Predefined queries that run the corpus operators on a data directory's ``documents`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm import (
    boilerplate,
    bpe,
    mixing,
    quality,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from cabstand.llm.columns import text_or_empty
from cabstand.operators.running import running_totals
from cabstand.runtime import filesystem
from cabstand.sources.datasets import dataset_path

NUM_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` dataset with enough partitions to use all cores.

    A scan cannot split a Parquet row group, so a single file no larger than one row group is
    repartitioned. Other inputs keep their scan partitioning.
    """
    path = dataset_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    if (
        filesystem.is_file(spark, path)
        and filesystem.file_bytes(spark, path) <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def load_default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the word-level vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    order_by = [F.col("source").asc_nulls_last()]
    numbered = running_totals(
        docs.select("source").distinct(), [], order_by, {"number": F.lit(1)}
    )
    return numbered.select("source", ((F.col("number") - 1) % 3 + 1).alias("weight"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model trained on 80% of the ids."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(dataset_path(data_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip per-site boilerplate lines from each document, using ``source`` to identify the site."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return boilerplate.strip_boilerplate(docs, count_as="n_dropped_lines")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 byte-balanced shards, co-locating identical texts."""
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        sharding.record_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64("text").alias("text_hash"),
    )
    assigned = sharding.assign_shards(
        docs, NUM_SHARDS, key="text_hash", size=F.col("size")
    )
    return assigned.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), load_default_vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and results under the base and current policies."""
    return quality.compute_quality_metrics(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        quality.CURRENT_POLICY.keeps().alias("kept"),
        "failures",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with cyclic source weights."""
    docs = read_documents(spark, data_dir)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = mixing.plan_mix(docs, assign_cyclic_weights(docs))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
