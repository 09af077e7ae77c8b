"""General-purpose column predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def is_one_of(column: Column | str, values: Iterable | str | int) -> Column:
    """Check whether the column is in ``values``. A string is treated as a single value."""
    column = col(column) if isinstance(column, str) else column
    return column.isin(_as_list(values))


def starts_with_any(column: str, prefixes: Iterable | str | int) -> Column:
    """Check whether the column starts with any of ``prefixes``."""
    conditions = (col(column).startswith(str(prefix)) for prefix in _as_list(prefixes))
    return reduce(operator.or_, conditions, lit(False))


def is_finite(column: str) -> Column:
    """Check whether a double is finite. NaN is excluded because Spark orders it above infinity."""
    return (col(column) > float("-inf")) & (col(column) < float("inf"))


def _as_list(values: Iterable | str | int) -> list:
    return [values] if isinstance(values, (str, int)) else list(values)
