"""Small helpers shared by the Arrow-batched text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

def values(column: pa.Array) -> Iterator:
    """The column's values one after the other, so that only one is unpacked at a time."""
    for value in column:
        yield value.as_py()


def struct_udf(schema: str, row: Callable[..., tuple]) -> Callable[..., Column]:
    """An Arrow-batched column function whose result is a struct.

    ``row`` gets one value per input column, null included, and returns the struct's fields.
    """
    kind = T._parse_datatype_string(schema)
    arrow_kind = to_arrow_type(kind)

    def batch(*columns: pa.Array) -> pa.Array:
        rows = [row(*cells) for cells in zip(*map(values, columns))]
        fields = zip(*rows) if rows else [()] * len(kind)
        arrays = [pa.array(list(x), field.type) for x, field in zip(fields, arrow_kind)]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_kind))

    def one(a: pa.Array) -> pa.Array:
        return batch(a)

    def two(a: pa.Array, b: pa.Array) -> pa.Array:
        return batch(a, b)

    def call(*columns: Column | str) -> Column:
        return F.arrow_udf({1: one, 2: two}[len(columns)], kind)(*columns)

    return call
