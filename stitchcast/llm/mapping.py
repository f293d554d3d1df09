"""Stream each partition's rows through a Python function in size-bounded Arrow batches."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from stitchcast.partitioning import repartition_for_compute
from stitchcast.settings import Keys

_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_ROW = 512
_ROWS_PER_SLICE = 256

ColumnTypes = Mapping[str, pa.DataType]


def get_arrow_types(df: DataFrame, *names: str) -> dict[str, pa.DataType]:
    """Return the Arrow types of the named columns."""
    return {name: to_arrow_type(df.schema[name].dataType) for name in names}


def _convert_arrow_column(column: pa.Array) -> list:
    """Convert numeric arrays to NumPy vectors (nulls as NaN) and other types to Python values."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    flat_values = column.flatten().to_numpy(zero_copy_only=False)
    end_offsets = np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
    return [flat_values[start:end] for start, end in pairwise([0, *end_offsets])]


def _iter_rows(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    row_type = namedtuple("Row", names)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from map(
                row_type,
                *map(_convert_arrow_column, batch.slice(start, _ROWS_PER_SLICE).columns)
            )


def batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield batches of consecutive rows, flushing at an estimated size of ``_BYTES_PER_BATCH``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _BYTES_PER_ROW + sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_types: ColumnTypes,
) -> DataFrame:
    """Apply ``func`` to each partition, mapping named tuples to tuples of ``output_types``."""
    schema = pa.schema(output_types)
    input_columns = df.columns

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_rows(func(_iter_rows(batches, input_columns))):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=schema
            )

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Keys,
    order_by: str,
    func: Callable[[list[tuple]], Iterable[tuple]],
    output_types: ColumnTypes,
) -> DataFrame:
    """Apply ``func`` to each group's sorted rows. The caller must ensure groups fit in memory."""

    def map_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, attrgetter(*keys)):
            yield from func(list(group))

    return map_rows(
        repartition_for_compute(df, keys).sortWithinPartitions(*keys, order_by),
        map_partition,
        output_types,
    )
