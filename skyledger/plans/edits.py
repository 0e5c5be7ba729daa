"""Inserts, updates and deletes as DataFrame transformations that return the updated table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from skyledger.functions.columns import Names, to_column_names
from skyledger.plans.joins import skew_safe_join


def insert_rows(table: DataFrame, rows: DataFrame, **values: str) -> DataFrame:
    """Append `rows`, taking each column from its SQL expression in `values` or else by name."""
    columns = [
        f"CAST({values.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in table.dtypes
    ]
    return table.union(rows.selectExpr(*columns))


def update_rows(
    table: DataFrame, changes: DataFrame, on: Names, by_id: bool = False, **values: str
) -> DataFrame:
    """Set columns to the SQL expressions in `values` for rows that have a match in `changes`.

    `changes` must have at most one row per join key and share no non-key column names with
    `table`. The expressions can reference the old values and the columns of the matching row.

    Set `by_id` when `on` is a unique key of `table`, which rules out skew. The join then needs no
    dedicated shuffle, so consecutive edits on that key shuffle and sort the table only once.
    """
    columns = [
        (
            f"CAST(if(_changed, {values[name]}, {name}) AS {dtype}) AS {name}"
            if name in values
            else name
        )
        for name, dtype in table.dtypes
    ]
    flagged_changes = changes.selectExpr("*", "true AS _changed")
    joined = (
        table.join(flagged_changes, to_column_names(on), "left")
        if by_id
        else skew_safe_join(table, flagged_changes, on)
    )
    return joined.selectExpr(*columns)


def update_where(table: DataFrame, condition: Column, **values: str) -> DataFrame:
    """Set columns to SQL expressions over the old values for rows where `condition` is true."""
    return table.withColumns(
        {
            name: when(condition, expr(values[name]).cast(dtype)).otherwise(col(name))
            for name, dtype in table.dtypes
            if name in values
        }
    )


def delete_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete rows that match a row of `keys` on all columns of `keys`."""
    return table.join(keys, keys.columns, "left_anti").selectExpr(*table.columns)


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where `condition` is true. Rows where it is null are kept."""
    return table.where(~coalesce(condition, lit(False)))
