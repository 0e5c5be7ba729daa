"""Helpers for running vectorized functions on size-bounded Arrow batches within Spark tasks.

Spark limits Arrow batches by row count, but the memory used by text processing scales with bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

MAX_BATCH_BYTES = 1 << 20


def slice_by_bytes(texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES) -> list[slice]:
    """Return contiguous slices of whole texts, each holding at most `max_bytes` plus one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    batch_ids = (np.cumsum(lengths) - lengths) // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of their `text` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = MAX_BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to column slices sized by the first (text) column."""

    def run(*columns: pa.Array) -> pa.Array:
        row_slices = slice_by_bytes(columns[0], max_bytes)
        return pa.concat_arrays(
            [
                func(*[column[row_slice] for column in columns])
                for row_slice in row_slices
            ]
        )

    return arrow_udf(run, return_type)


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Flat-map `func` over size-bounded batches of `rows`, which must have a `text` column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes):
            yield from func(batch)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Apply `func` to batches of about `batch_size` rows, sorted by the integer column `key`.

    A group is never split across batches. Use this when groups are too small to justify one call
    each. The caller is responsible for bounding the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while len(buffer) > batch_size:
                keys = buffer[key].to_numpy()
                split_index = int(np.searchsorted(keys, keys[batch_size - 1], "right"))
                if split_index == len(buffer):
                    break
                yield func(buffer[:split_index])
                buffer = buffer[split_index:]
        if buffer:
            yield func(buffer)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a single struct array."""
    return pa.record_batch(fields).to_struct_array()
