"""Utilities for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.session import register_module_by_value

register_module_by_value(__package__)

SLICE_BYTES = 2**20

Built = TypeVar("Built")


class PerWorker(Generic[Built]):
    """Lazily builds a bounded-size object, such as a tokenizer, once per Python worker and caches it across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Built], *args: Any):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, args))}
        )

    def get(self) -> Built:
        cache = self._slot.value
        if "built" not in cache:
            factory, args = cloudpickle.loads(cache["recipe"])
            cache["built"] = factory(*args)
        return cache["built"]


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_size(sizes: Sequence[int], limit: int) -> list[tuple[int, int]]:
    """Split items into contiguous ``(start, end)`` chunks. A chunk may exceed `limit` by less than its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return list(pairwise([*starts.tolist(), len(sizes)]))


def build_list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.ones(len(column), np.int64)
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def iter_bounded_slices(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `SLICE_BYTES`, measured over `columns`."""
    for batch in batches:
        for start, end in split_by_size(
            sum(_row_sizes(batch[name]) for name in columns), SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    output_ddl: str,
) -> DataFrame:
    """Replace `input_cols`, row for row, with the columns declared in `output_ddl`; other columns pass through.

    `func` is called on each bounded slice with one Arrow array per input column and returns one sequence per output.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    output_fields = StructType.fromDDL(output_ddl)
    schema = StructType([*passthrough_fields, *output_fields])
    arrow_types = to_arrow_schema(output_fields).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(batches, input_cols):
            results = zip(
                func(*(batch[name] for name in input_cols)), arrow_types, strict=True
            )
            columns = [pa.array(values, arrow_type) for values, arrow_type in results]
            yield pa.record_batch(
                [*(batch[field.name] for field in passthrough_fields), *columns],
                names=schema.names,
            )

    return df.mapInArrow(map_batches, schema)
