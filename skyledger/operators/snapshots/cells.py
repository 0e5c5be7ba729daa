"""Helpers for filtering snapshot rows and for reading and validating their cells."""

from pyspark.sql import DataFrame

from skyledger.functions.clock import CLOCK_PATTERN
from skyledger.sources.layouts import LAYOUTS
from skyledger.sources.literals import literal_table

CAPTURE_KEY = ["step_id", "dataset"]

_INT_PATTERN = r"\A-?[0-9]+\z"


def filter_expected_and_actual(snapshots: DataFrame) -> DataFrame:
    """Return the rows whose side is `expected` or `actual`."""
    return snapshots.where("side IN ('expected', 'actual')")


def baseline(snapshots: DataFrame) -> DataFrame:
    """Return the expected rows of step 0."""
    return snapshots.where("side = 'expected' AND step_id = 0")


def with_layout(rows: DataFrame) -> DataFrame:
    """Join rows to their dataset's layout metadata, dropping rows that have no layout.

    Adds `table_name`, `column_names`, `defaults` and `key_positions`.
    """
    layouts = literal_table(
        rows.sparkSession,
        [
            (
                layout.dataset,
                layout.name,
                layout.columns,
                [cell.default for cell in layout.cells],
                layout.positions(layout.key),
            )
            for layout in LAYOUTS
        ],
        "dataset int, table_name string, column_names array<string>, defaults array<string>, "
        "key_positions array<int>",
    )
    return rows.join(layouts.hint("broadcast"), "dataset")


def folded_cell(position: int | str) -> str:
    """Return SQL that lowercases a cell for key comparison, yielding null if it is omitted."""
    return f"lower(get(cells, {position}))"


def cell_violation_sql(
    value: str, kind: str, required: str, max_length: str, positive: str
) -> str:
    """Return SQL that yields the first rule a cell violates, or null if it is valid.

    Every argument is a SQL expression, so the rules can be literals or columns of a joined table.
    """
    return f"""
        CASE WHEN {value} IS NULL THEN if({required}, 'not_null', NULL)
             WHEN {kind} = 'text' THEN if(length({value}) > {max_length}, 'length', NULL)
             WHEN {kind} = 'bool' THEN if({value} IN ('0', '1'), NULL, 'type')
             WHEN {kind} = 'time' THEN if({value} RLIKE r'{CLOCK_PATTERN}', NULL, 'type')
             WHEN {value} NOT RLIKE r'{_INT_PATTERN}' THEN 'type'
             WHEN try_cast({value} AS int) IS NULL THEN 'type'
             WHEN {positive} AND try_cast({value} AS int) <= 0 THEN 'positive'
        END"""
