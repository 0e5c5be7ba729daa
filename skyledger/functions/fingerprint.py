"""Row fingerprints: one normalized string per row, for any number of columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    repeat,
    replace,
    size,
)

from skyledger.functions.columns import ColumnOrName

# Fingerprint format: cells joined by '#', padded with empty cells to at least 15.
CELL_SEPARATOR = "#"
MIN_CELLS = 15


def normalize(text: ColumnOrName) -> Column:
    """Normalize text for comparison: lowercase it, remove spaces and treat null as empty."""
    return lower(replace(coalesce(text, lit("")), lit(" ")))


def fingerprint(cells: ColumnOrName) -> Column:
    """Join, normalize and pad an array of cells into a fingerprint string.

    Separators inside cells are not escaped, so fingerprints of different rows can collide.
    """
    padding = repeat(lit(CELL_SEPARATOR), MIN_CELLS - greatest(size(cells), lit(1)))
    return concat(normalize(array_join(cells, CELL_SEPARATOR, "")), padding)
