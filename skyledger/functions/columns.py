"""Helpers for functions that accept columns or column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str
Names = str | Sequence[str]


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def to_column_names(names: Names) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def to_join_key_mapping(on: Names | Mapping[str, str]) -> dict[str, str]:
    """Map one side's join keys to the other's; plain column names map to themselves."""
    return (
        dict(on)
        if isinstance(on, Mapping)
        else {name: name for name in to_column_names(on)}
    )
