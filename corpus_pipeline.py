"""From raw documents to a tokenized training mix, in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns. See the operators' docstrings for how they handle nulls, empty and very
long texts, ties and duplicate rows. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm import boilerplate, bpe, mixing, quality, simhash
from cabstand.llm.queries import (
    assign_cyclic_weights,
    load_default_vocabulary,
    read_documents,
)
from cabstand.runtime.scratch import store
from cabstand.runtime.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and blank texts."""
    return quality.keep_good(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped."""
    return boilerplate.strip_boilerplate(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Exact duplicate rows are also removed."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. Each row appears up to three times; rows without words are dropped."""
    return mixing.mix(docs, assign_cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed ``token_ids`` and the SHA-256 of the decoded text. Null text has neither."""
    decoded = bpe.round_trip(docs, load_default_vocabulary(), keep=["doc_id", "source"])
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder to write the tokenized mix to, as Parquet"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
