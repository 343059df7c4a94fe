"""Read landing CSV files, one row each, from the `landing_files` export or, if absent, from `.csv` files on disk.

Files on disk are discovered recursively and decoded as UTF-8. The source table is inferred from the parent directory
(`orders/0001.csv`), falling back to the file name (`shop_order_items_2025.csv`). Each file is read by a single task;
use `stallbook.layers.bulk` for files that are too large for that.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from stallbook.sources.exports import (
    STREAM_OPTIONS,
    has_export,
    read_export,
    stream_export,
)
from stallbook.sources.schemas import SOURCE_SCHEMAS

LANDING_EXPORT_NAME = "landing_files"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landing files received so far."""
    if has_export(spark, data_dir, LANDING_EXPORT_NAME):
        return read_export(spark, data_dir, LANDING_EXPORT_NAME)
    files = spark.read.load(data_dir, "binaryFile", _FILE_SCHEMA, **_FILE_OPTIONS)
    if files.isEmpty():
        # A load overwrites Bronze, so a mistyped path must not be treated as empty input.
        raise FileNotFoundError(
            f"{data_dir} holds neither {LANDING_EXPORT_NAME}.parquet nor any .csv file."
        )
    return _to_landing_rows(files)


def stream_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landing files as a stream that processes each file once, as it arrives."""
    if has_export(spark, data_dir, LANDING_EXPORT_NAME):
        return stream_export(spark, data_dir, LANDING_EXPORT_NAME)
    return _to_landing_rows(
        spark.readStream.load(
            data_dir, "binaryFile", _FILE_SCHEMA, **_FILE_OPTIONS | STREAM_OPTIONS
        )
    )


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file_id, source_table and path of every `.csv` file without reading its content."""
    files = spark.read.load(data_dir, "binaryFile", _FILE_SCHEMA, **_FILE_OPTIONS)
    return files.select(*_file_identity_columns(), "path")


def _to_landing_rows(files: DataFrame) -> DataFrame:
    return files.select(
        *_file_identity_columns(),
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        regexp_replace(
            col("content").cast("string"), rf"\A{BYTE_ORDER_MARK}", ""
        ).alias("content"),
    )


def _file_identity_columns() -> list[Column]:
    return [
        xxhash64("path").alias("file_id"),
        _infer_source_table("path").alias("source_table"),
    ]


def _infer_source_table(path_col: str) -> Column:
    segments = split(path_col, "/")
    parent_dir = element_at(segments, -2)
    file_name = element_at(segments, -1)
    # A file name may have other text between the words of a source name, as in `category_name_translation.csv`.
    name_matches = [
        when(file_name.rlike("(?i)" + source.replace("_", ".+")), source)
        for source in SOURCE_SCHEMAS
    ]
    return coalesce(when(parent_dir.isin(*SOURCE_SCHEMAS), parent_dir), *name_matches)
