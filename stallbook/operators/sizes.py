"""Table size estimates and size-based optimizations. None of them affects query results."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

# Inputs up to this size are cheap to broadcast or process in one task, regardless of skew.
SMALL_TABLE_BYTES = 8 * 2**20
# Below the first size a shuffle costs more than it saves. The second is the approximate size of one input split.
MIN_SPREAD_BYTES, SPLIT_BYTES = 2**20, 128 * 2**20
# Sampling this many files is enough to find frequent values, regardless of the total file count.
SAMPLE_FILES = 512


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    return get_input_size_bytes(rows) <= SMALL_TABLE_BYTES


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its input is small; otherwise return it unchanged."""
    return broadcast(table) if is_small(table) else table


def get_file_metadata(rows: DataFrame, field: str) -> Column | None:
    """Return a `_metadata` field such as file_path, or None if it is unavailable, e.g. without a file source."""
    try:
        metadata = rows.metadataColumn("_metadata")
        (metadata_field,) = rows.select(metadata).schema
    except AnalysisException:
        return None
    return metadata[field] if field in metadata_field.dataType.names else None


def some_files(table: DataFrame) -> DataFrame:
    """Sample about `SAMPLE_FILES` input files without opening the rest. Without file metadata, return all rows."""
    modulus = _count_input_files(table) // SAMPLE_FILES
    path = get_file_metadata(table, "file_path") if modulus > 1 else None
    return table if path is None else table.where(xxhash64(path) % modulus == 0)


def repartition_if_few_splits(table: DataFrame, unique_key: str) -> DataFrame:
    """Repartition across all cores ahead of expensive processing, unless the scan already has enough splits."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    if (
        MIN_SPREAD_BYTES < get_input_size_bytes(table) < parallelism * SPLIT_BYTES
        and _count_input_files(table) < parallelism
    ):
        return table.repartition(parallelism, unique_key)
    return table


def _count_input_files(table: DataFrame) -> int:
    # `table.inputFiles()` would fetch every path from the JVM.
    return len(table._jdf.inputFiles())
