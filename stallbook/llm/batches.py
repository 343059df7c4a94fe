"""Conversions between the Arrow record batches a task receives and the flat NumPy arrays it processes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from stallbook.llm.arrays import lengths_to_offsets, chunk_by_size


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at 8 MB, unless a size is already configured. Results are unaffected.

    Each task holds about four copies of a batch outside the JVM heap, and the default allows 64 MB per batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "8m")


def unpack_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array, which must not contain nulls."""
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = array.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, array.offset + len(array) + 1
    )[array.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `unpack_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_list_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric list array, which must not contain nulls."""
    return array.flatten().to_numpy(), array.value_lengths().to_numpy().astype(np.int64)


def pack_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths. Inverse of `unpack_list_array`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused, and would otherwise retain each task's peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the values in `column` total at most `max_bytes`. An oversized value gets its own batch."""
    for batch in batches:
        release_memory()
        _, offsets = unpack_binary_array(batch[column])
        for row_slice in chunk_by_size(np.diff(offsets), max_bytes):
            yield batch[row_slice]
