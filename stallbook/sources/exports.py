"""Parquet exports: a directory with one `<table>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.sources.files import Storage
from stallbook.sources.schemas import (
    LANDING_FILES_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    SOURCE_SCHEMAS,
)


def get_export_name(source: str) -> str:
    """Return the export table name for one of the eight sources."""
    return f"raw_{source}"


SCHEMAS = {
    **{get_export_name(source): schema for source, schema in SOURCE_SCHEMAS.items()},
    "order_updates": ORDER_UPDATES_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
}

# A backlog is processed in micro-batches of this size, each committed separately.
BYTES_PER_BATCH = 64 * 2**30
# Override maxFileAge: by default, Spark skips files more than a week older than the newest one.
STREAM_OPTIONS = {"maxBytesPerTrigger": BYTES_PER_BATCH, "maxFileAge": "36500d"}


def has_export(spark: SparkSession, data_dir: str, table: str) -> bool:
    return Storage(spark, data_dir).exists(f"{data_dir}/{table}.parquet")


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_export(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that processes each file once, as it arrives."""
    if not has_export(spark, data_dir, table):
        raise FileNotFoundError(f"{data_dir} holds no {table}.parquet.")
    reader = spark.readStream.schema(SCHEMAS[table]).options(**STREAM_OPTIONS)
    # The braces turn the path into a glob pattern, which Spark requires to stream a single file.
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
        f"{data_dir}/{{{table}.parquet}}"
    )
