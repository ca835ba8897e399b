"""Helpers for running NumPy code over a column in slices of bounded size."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target slice size in bytes or list elements. A slice can exceed it by at most one value.
SLICE_SIZE = 2**19
ROWS_PER_CHUNK = 128

Batches = Iterator[pa.RecordBatch]


class CodeShippingWrapper:
    """Unpickles as the wrapped value, even on executors that cannot import its classes."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def has_duplicate_ids(documents: DataFrame) -> bool:
    """Check whether any non-null ``doc_id`` is duplicated. Reads only the id column."""
    return documents.selectExpr("count(doc_id) > count(DISTINCT doc_id)").first()[0]


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the full ``text`` that sorts first.

    The text is shuffled only if there are duplicate ids.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    texts = texts.filter("doc_id IS NOT NULL")
    if has_duplicate_ids(texts):
        return texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    return texts


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes`` each sum to about ``target_size``."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split a string or list column into slices of about ``target_size`` bytes or elements."""
    size_of = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return (
        values[span]
        for span in slice_by_size(size_of(values).fill_null(0).to_numpy(), target_size)
    )


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    target_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to each slice of a column. It must return one ``return_type`` per row."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch, target_size))

    # Mark the UDF nondeterministic so the optimizer does not inline it at every use of its result.
    return apply.asNondeterministic()(column)


def map_text_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of rows, bounded by the total size of their ``text``."""

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for span in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_SIZE
            ):
                yield from func(batch[span]).to_batches()

    return df.mapInArrow(apply, schema)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting only one small chunk to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CHUNK):
            yield from batch.slice(start, ROWS_PER_CHUNK).to_pylist()


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into record batches of bounded size."""
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += sum(map(sys.getsizeof, row))
        if pending_bytes >= SLICE_SIZE:
            yield pa.record_batch(list(map(list, zip(*pending))), schema=schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.record_batch(list(map(list, zip(*pending))), schema=schema)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the ``n + 1`` offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the size of each list."""
    sizes = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(), sizes.to_numpy().astype(np.int64)
