"""Helpers for processing text with NumPy on executors, in Arrow batches of a few megabytes.

Variable-length lists are stored as flat values plus offsets: list `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    The default is up to 64 MB per batch, and the JVM and Python worker each hold several copies.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 7 // 8)


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Map `batch_fn` over slices of a DataFrame with a `text` column, producing `schema` columns.

    Rows are never split, so task memory scales with the longest text plus `slice_bytes`, which
    defaults to `SLICE_BYTES`.
    """
    configure_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield pa.record_batch(
                    list(batch_fn(batch[row_slice])), schema=arrow_schema
                )
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def _release_memory() -> None:
    """Return freed memory to the OS, so the worker does not stay at peak usage in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_by_bytes(texts: pa.Array, slice_bytes: int | None = None) -> list[slice]:
    """Split a text column into row slices of about `slice_bytes` (default `SLICE_BYTES`)."""
    slice_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // (
        slice_bytes or SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Null counts as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of numbers as a single binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.add.accumulate(offsets, out=offsets)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten struct lists into parent indices and one array per field. Null counts as empty."""
    list_indices = np.arange(len(lists)).repeat(
        lists.value_lengths().fill_null(0).to_numpy()
    )
    return [list_indices, *(field.to_numpy() for field in lists.flatten().flatten())]


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.arange(len(offsets) - 1).repeat(offsets[1:] - offsets[:-1])


def positions(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(lengths)


def chunk_lists(offsets: np.ndarray, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each list into chunks of `chunk_size` values. The last chunk may be shorter.

    Returns the chunk offsets into the values, and the list offsets into the chunks.
    """
    chunk_counts = -(-np.diff(offsets) // chunk_size)
    starts = (
        np.repeat(offsets[:-1], chunk_counts) + positions(0, chunk_counts) * chunk_size
    )
    return np.append(starts, offsets[-1]), lengths_to_offsets(chunk_counts)
