"""Predefined jobs over a directory containing the `documents`, `labels`, `benchmark` and `embeddings` tables.

Each job applies one operator to a whole table and returns row-level results, so that runs can be audited or compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    xxhash64,
)

from stallbook.llm import sentence_pieces, token_files, toxicity
from stallbook.llm.decontamination import find_contamination
from stallbook.llm.documents import total_span_length, text_or_empty
from stallbook.llm.fragments import resolve_tokenizer_path
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.repeats import remove_duplicate_spans
from stallbook.llm.sharding import assign_shards
from stallbook.llm.simhash import find_near_duplicates
from stallbook.llm.token_counts import count_tokens
from stallbook.llm.top_k import top_k
from stallbook.sources.scratch import new_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS, END_ID = 2048, 0
NUM_SHARDS = 24
NEIGHBOURS, QUERY_EVERY = 20, 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of ids whose labels are held out for evaluating the toxicity model."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the held-out set."""
    return toxicity.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate spans of 400 bytes or more, with a digest of the remainder."""
    return remove_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted class, and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= toxicity.DEFAULT_CUTOFF).cast("int")
    scores = toxicity.score(docs, train_toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the texts and notices of common licenses in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 2,048-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token ids, token count and whether the round trip was lossless."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").withColumn(
        "digest", xxhash64(text_or_empty())
    )
    encoded = sentence_pieces.encode(docs, model_path, keep=("doc_id", "digest"))
    return sentence_pieces.decode(encoded, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        (xxhash64("text") == col("digest")).alias("round_trip"),
        "ids",
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shuffled shards with equal row counts, stratified by source."""
    size = octet_length(text_or_empty()).cast("long") + 8
    docs = read_table(spark, data_dir, "documents")
    summaries = docs.select(
        "doc_id",
        "source",
        size.alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(summaries, NUM_SHARDS).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        # Rank-based shard assignments are not stable when a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by ten-word benchmark matches, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def arrow_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow token files, then read back each document's location and checksum.

    If `output_dir` is omitted, the files go to the cluster's shared scratch directory and are deleted when the
    application exits.
    """
    if output_dir is None:
        scratch = new_folder(spark, "tokens")
        scratch.remove_at_exit()
        output_dir = scratch.path
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_ID
    )
    return token_files.read_checksums(spark, output_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    return top_k(
        read_table(spark, data_dir, "embeddings"),
        col("vec_id") % QUERY_EVERY == 0,
        NEIGHBOURS,
    )
