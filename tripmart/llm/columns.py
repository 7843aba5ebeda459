"""Column expressions shared across operators. All of them run in the JVM."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def collection_literal(value: Any, data_type: str) -> Column:
    """Build one literal from a list or mapping. `lit` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark re-evaluates expressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array, a cumulative sum by default.

    Each pass doubles the stride (Hillis-Steele), which takes O(n log n) steps. Appending to an
    array in a fold would take O(n^2).
    """

    def apply_pass(acc: Column, level: Column) -> Column:
        stride = shift_left(F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        last_level = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), initial, apply_pass)

    return let(values, scan)


def code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so `between` can slice without scanning from the start."""
    return F.encode(text, "UTF-32")


def between(encoded: Column, start: Column, end: Column) -> Column:
    """Return the substring at the zero-based range [start, end) of a `code_points` value."""
    part = F.substring(
        encoded, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")
    )
    # The decoder strips one leading BOM, so prepend one to preserve a leading U+FEFF in the text.
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")
