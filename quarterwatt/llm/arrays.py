"""Helpers for vectorized text processing within a task, using flat NumPy arrays with offsets."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Spark sizes its batches by row count. Chunking them by bytes keeps temporary arrays small.
CHUNK_BYTES = 2**20


def map_texts(
    function: Callable[[pa.Array], pa.Array], texts: Column, result_type: str
) -> Column:
    """Apply ``function`` to chunks of texts in an Arrow UDF. It must return one value per text."""

    @arrow_udf(result_type)
    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch[chunk_slice]) for chunk_slice in chunk_texts(batch)]
        )

    return apply_in_chunks(texts)


def bind_group_function(
    function: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind leading arguments like ``partial``, but with the type hints that ``applyInArrow`` requires."""

    def apply(group: pa.Table) -> pa.Table:
        return function(*args, group)

    return apply


def release_memory() -> None:
    """Release unused memory held by Arrow's pool, since the worker shares its machine with the executor's heap."""
    pa.default_memory_pool().release_unused()


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group texts into chunks of about ``limit`` bytes, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices that group items into chunks whose total size, excluding the last item, is below ``limit``."""
    boundaries = [
        *run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist(),
        len(sizes),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of their boundaries."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose elements hold the raw bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def byte_ngrams(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the byte n-gram at each position as an integer of type ``dtype``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1).astype(
        np.dtype(dtype).newbyteorder("=")
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Given run lengths, return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Given run lengths, return each element's position within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)
