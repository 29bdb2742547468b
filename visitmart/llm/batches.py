"""Convert between Arrow batches and Python rows within a task, in bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_BATCH_SIZE = 1024


def values_of(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Yield a column's Python values; lists become NumPy arrays unless their chunk has nulls."""
    for start in range(0, len(column), _BATCH_SIZE):
        chunk = column.slice(start, _BATCH_SIZE)
        if chunk.null_count:
            yield from chunk.to_pylist()
        else:
            yield from chunk.to_numpy(zero_copy_only=False).tolist()


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _BATCH_SIZE):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.record_batch(columns, schema=schema)


def rows_to_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    batches = list(rows_to_batches(rows, schema))
    return pa.Table.from_batches(batches) if batches else schema.empty_table()


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows, as tuples, through ``transform``."""
    return df.mapInArrow(
        lambda batches: rows_to_batches(transform(batches_to_rows(batches)), schema),
        from_arrow_schema(schema),
    )
