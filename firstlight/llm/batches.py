"""Run NumPy code over the Arrow batches of a DataFrame, a bounded amount of text at a time."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
BATCH_BYTES = 4 << 20

_BYTES_PER_ROW = 32
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]
Batches = Iterator[pa.RecordBatch]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split the rows into contiguous slices of about ``slice_bytes``, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // slice_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` while limiting Python worker memory, which is shared with the executor.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless already configured. Workers are
    reused across tasks, so unused memory in the Arrow pool is released after each task.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``kernel`` over slices of ``df`` to produce ``schema``. Requires a ``text`` column."""
    output_schema = arrow_schema(schema)

    def apply_kernel(batches: Batches) -> Batches:
        for chunks in group_batches(batches, slice_bytes):
            yield pa.RecordBatch.from_pydict(
                kernel(pa.concat_batches(chunks)), schema=output_schema
            )

    return map_batches(df, apply_kernel, schema)


def group_batches(
    batches: Batches, target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Split batches into small slices and yield groups with about ``target_bytes`` of text."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            chunks.append(batch[row_slice])
            buffered_bytes += chunks[-1]["text"].nbytes + _BYTES_PER_ROW * len(
                chunks[-1]
            )
            if buffered_bytes + SLICE_BYTES > target_bytes:
                yield chunks
                chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of their boundaries."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``strings_to_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def unnest(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of numeric structs into parent row indices followed by one array per field."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, *(field.to_numpy() for field in lists.flatten().flatten())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
