"""String collation helpers used for sorting and comparison throughout the database.

*Text order* sorts by the lowercased value and breaks ties on the original value. Case-insensitive
comparisons only lowercase; they do not trim whitespace or strip accents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from skyledger.functions.columns import ColumnOrName, to_column

LIST_SEPARATOR = ","


def text_sort_keys(*columns: ColumnOrName) -> list[Column]:
    """Return sort keys that order each of `columns` in text order."""
    return [key for column in columns for key in (lower(column), to_column(column))]


def text_key(column: ColumnOrName) -> Column:
    """Return a struct that compares in text order, for use with `min`, `min_by`, `least`, etc."""
    return struct(lower(column).alias("folded"), to_column(column).alias("text"))


def min_by_text_order(column: ColumnOrName) -> Column:
    """Aggregate to the minimum value in text order. The column must not contain nulls."""
    return F.min(text_key(column))["text"]


def join_sorted(values: ColumnOrName) -> Column:
    """Join the non-null elements of an array in text order; return null if there are none."""
    sorted_values = sort_array(transform(values, text_key))["text"]
    return when(count_non_null(values) > 0, array_join(sorted_values, LIST_SEPARATOR))


def count_non_null(values: ColumnOrName) -> Column:
    """Count the non-null elements of an array; return 0 for a null array."""
    return coalesce(array_size(array_compact(values)), lit(0)).cast("bigint")


def distinct_lowercase(values: ColumnOrName) -> Column:
    """Return the distinct lowercased, non-null elements of an array; empty for a null array."""
    lowercased = array_distinct(transform(array_compact(values), lower))
    return coalesce(lowercased, array())


def array_contains_ignore_case(values: ColumnOrName, value: ColumnOrName) -> Column:
    """Check whether an array contains `value`, ignoring case; false if either is null."""
    return coalesce(array_contains(transform(values, lower), lower(value)), lit(False))
