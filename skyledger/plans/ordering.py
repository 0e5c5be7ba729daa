"""Skew-safe row numbers, ordered lists and running aggregates.

A window or `collect_list` over a hub airport would send a third of the data to one task. These
functions instead range-partition by group *and* sort order, so a large group is split into
consecutive *slices* that are processed in parallel and then combined.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.arithmetic import truncating_div
from skyledger.functions.columns import ColumnOrName, Names, to_column, to_column_names
from skyledger.functions.text import LIST_SEPARATOR
from skyledger.plans.staging import checkpoint

SLICE_COLUMN = "_slice"
ROWS_PER_WINDOW = 100_000
ROWS_PER_LIST_SLICE = 1 << 14


def sort_into_slices(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    pin: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Sort `rows` globally and materialize the result with `pin`.

    Adds `_slice`, which increases with the sort keys, and `_row`, which is consecutive per slice.
    """
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    position_cols = {
        SLICE_COLUMN: spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return pin(ordered.withColumns(position_cols))


def with_row_number(
    rows: DataFrame,
    group_by: Names,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    pin: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add a 64-bit row number per group. Group keys must be non-null and `order_by` have no ties.

    If `group_by` is empty, the whole table is numbered and returned in that order. When only the
    numbers matter and not the output order, pass `stage` as `pin` to use far less disk.
    """
    group_by = to_column_names(group_by)
    sliced = sort_into_slices(rows, [*group_by, *order_by], pin)
    slice_stats = sliced.groupBy(*group_by, SLICE_COLUMN).agg(
        count("*").alias("size"), F.max("_row").alias("last_row")
    )
    last_row_number = F.sum("size").over(
        Window.partitionBy(*group_by).orderBy(SLICE_COLUMN)
    )
    offsets = slice_stats.select(
        *group_by, SLICE_COLUMN, (last_row_number - col("last_row")).alias("_shift")
    )
    if not group_by:
        # There is at most one offset per partition, and broadcasting preserves the sort order.
        offsets = broadcast(offsets)
    return sliced.join(offsets, [*group_by, SLICE_COLUMN]).select(
        *rows.columns, expr("_row + _shift").alias(output_col)
    )


def top_n_per_group(
    rows: DataFrame, group_by: Names, order_by: Sequence[ColumnOrName], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `place`.

    Spark applies a small limit both before and after the shuffle, so a skewed group shuffles only
    `limit` rows from each input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*to_column_names(group_by)).orderBy(*order_by)
    )
    return rows.withColumn("place", row_number).where(col("place") <= limit)


def collect_ordered_lists(
    rows: DataFrame,
    group_by: Names,
    order_by: Sequence[ColumnOrName],
    lists: Mapping[str, str],
    totals: (
        Mapping[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]] | None
    ) = None,
) -> DataFrame:
    """Aggregate each group into comma-separated lists in ascending order, plus optional totals.

    `lists` maps each output name to a string column; nulls are skipped and an empty list is null.
    `totals` maps each output name to an aggregate function that can be reapplied to its partial
    results (`sum`, `min`, `max`) and its input column. Slices are sorted and concatenated in
    parallel, and only the resulting strings are merged. Each slice is held in memory that cannot
    spill, so it is capped at `ROWS_PER_LIST_SLICE` rows.
    """
    group_by, totals = to_column_names(group_by), totals or {}
    # Break ties on all aggregated columns so that a retried task produces the same slices.
    value_cols = [*lists.values(), *[column for _, column in totals.values()]]
    sliced = (
        rows.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by, *value_cols)
        .withColumn(
            SLICE_COLUMN,
            expr(f"monotonically_increasing_id() div {ROWS_PER_LIST_SLICE}"),
        )
    )
    sort_keys = [
        to_column(key).alias(f"_key{index}") for index, key in enumerate(order_by)
    ]
    entries = sort_array(collect_list(struct(*sort_keys, *lists.values())))
    partial_aggs = sliced.groupBy(*group_by, SLICE_COLUMN).agg(
        *[
            _concat_entries(entries, column).alias(name)
            for name, column in lists.items()
        ],
        *[
            aggregate(column).alias(name)
            for name, (aggregate, column) in totals.items()
        ],
    )
    sorted_slices = sort_array(collect_list(struct(SLICE_COLUMN, *lists)))
    return partial_aggs.groupBy(*group_by).agg(
        *[_concat_entries(sorted_slices, name).alias(name) for name in lists],
        *[aggregate(name).alias(name) for name, (aggregate, _) in totals.items()],
    )


def _concat_entries(entries: Column, field: str) -> Column:
    return when(count(field) > 0, array_join(entries[field], LIST_SEPARATOR))


def with_running_totals(
    rows: DataFrame,
    group_by: Names,
    position: str,
    totals: Mapping[str, ColumnOrName],
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add cumulative sums of the non-null `totals` per group, up to and including each row.

    `position` must be an integer column that is unique within a group. Each block of
    `rows_per_window` positions is summed independently, then offset by the total of earlier blocks.
    """

    def add_carry(block_sum: Column, carry: Column) -> Column:
        return block_sum + zeroifnull(carry)

    return _with_running_aggregate(
        rows,
        to_column_names(group_by),
        position,
        totals,
        F.sum,
        add_carry,
        rows_per_window,
    )


def with_running_maxima(
    rows: DataFrame,
    group_by: Names,
    position: str,
    maxima: Mapping[str, ColumnOrName],
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add cumulative maxima per group, in the same way as `with_running_totals`."""
    return _with_running_aggregate(
        rows,
        to_column_names(group_by),
        position,
        maxima,
        F.max,
        greatest,
        rows_per_window,
    )


def _with_running_aggregate(
    rows: DataFrame,
    group_by: list[str],
    position: str,
    values: Mapping[str, ColumnOrName],
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
    rows_per_window: int,
) -> DataFrame:
    blocks = rows.withColumn("_block", truncating_div(position, rows_per_window))
    block_window = Window.partitionBy(*group_by, "_block").orderBy(position)
    group_window = Window.partitionBy(*group_by).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = struct(
        *[aggregate(name).over(preceding_blocks).alias(name) for name in values]
    )
    carries = (
        blocks.groupBy(*group_by, "_block")
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            *group_by,
            "_block",
            when(count("*").over(preceding_blocks) > 0, carry).alias("_carry"),
        )
        .where("_carry IS NOT NULL")
    )
    return (
        blocks.withColumns(
            {
                name: aggregate(value).over(block_window)
                for name, value in values.items()
            }
        )
        .join(carries, [*group_by, "_block"], "left")
        .withColumns({name: combine(col(name), col("_carry")[name]) for name in values})
        .drop("_block", "_carry")
    )
