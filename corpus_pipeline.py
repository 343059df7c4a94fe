"""Corpus pipeline: filter toxic, duplicate and contaminated text from raw documents, then encode it as token ids.

Each stage takes the session, the previous stage's output, and the directory containing the `labels` and `benchmark`
tables. All stages except the last preserve the input columns, including any extra ones. Handling of null ids, null or
very long texts, duplicate rows and empty tables is defined by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from stallbook.llm import (
    decontamination,
    jobs,
    repeats,
    sentence_pieces,
    simhash,
    toxicity,
)
from stallbook.llm.batches import limit_batch_size
from stallbook.llm.fragments import resolve_tokenizer_path
from stallbook.sources.scratch import materialize

# About 50 tokens, the usual memorization threshold. Any 50-word passage exceeds this, even with short words.
MIN_REPEAT_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents scoring 0.3 or more. No-op without labels."""
    limit_batch_size(spark)
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster. Texts without words form one cluster."""
    limit_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicated passage, drop documents left empty, and recompute `n_chars`."""
    limit_batch_size(spark)
    deduplicated_df = repeats.deduplicate_substrings(docs, MIN_REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    limit_batch_size(spark)
    return decontamination.decontaminate(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `ids` and their count, `n_tokens`, overwriting those columns if present."""
    limit_batch_size(spark)
    encoded_df = sentence_pieces.encode(
        docs, resolve_tokenizer_path(jobs.PIECE_MODEL), keep=docs.drop("text").columns
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
