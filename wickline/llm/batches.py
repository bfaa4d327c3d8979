"""Utilities for applying NumPy functions to size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Batch functions need tens of bytes of working memory per input byte.
BATCH_BYTES = 1 << 20


def make_batch_udf(
    transform: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that passes a task's string or binary values to ``transform`` in batches.

    The UDF is marked non-deterministic only to stop Spark from evaluating it a second time for a
    filter on its result.
    """

    @arrow_udf(return_type)
    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(
            array[rows]
            for array in arrays
            for rows in slice_rows_by_bytes(array, batch_bytes)
        )
        # Python workers are reused across tasks and would otherwise retain freed Arrow buffers.
        pa.default_memory_pool().release_unused()

    return apply.asNondeterministic()


def slice_rows_by_bytes(
    values: pa.Array, batch_bytes: int = BATCH_BYTES
) -> list[slice]:
    """Return contiguous row slices, each exceeding ``batch_bytes`` by at most its last value."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), batch_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices whose total size exceeds ``limit`` by at most their last item."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of ``items`` into one binary value per pair of adjacent ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(items.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Return the distinct words, each occurrence's dictionary index, and each text's offset into
    those indices.
    """
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    return words.dictionary, words.indices.to_numpy(), offsets


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
