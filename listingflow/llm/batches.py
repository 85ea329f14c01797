"""Computed columns by Arrow batches of a few hundred rows, so that long texts stay within a task's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROWS = 500


def with_columns(rows: DataFrame, columns: dict[str, T.DataType], make: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``rows`` with columns that ``make`` computes from a batch; existing ones of those names are replaced."""
    kept = [f for f in rows.schema.fields if f.name not in columns]
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in columns.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *make(part)], schema.names)

    return rows.mapInArrow(run, schema)
