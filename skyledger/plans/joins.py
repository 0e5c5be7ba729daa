"""Join helpers for skewed and large tables. A broadcast is only forced for a known row count."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from skyledger.functions.columns import Names, to_column_names

# Tables known to have more rows than this are not broadcast through the driver.
MAX_BROADCAST_ROWS = 100_000

# Bin width, in bits, at each level of the range join index.
_RANGE_LEVELS = (0, 7, 14, 21, 28, 35, 42, 49, 56, 63)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join between two potentially large tables, so that neither is broadcast.

    Without the hint, Spark broadcasts a side whose size, estimated from compressed files, looks
    small. Millions of IDs can fall under the threshold and then expand into a hash table about
    twenty times that size on the driver, once for each concurrently running plan.
    """
    return df.hint("merge")


def sized(df: DataFrame, row_count: int) -> DataFrame:
    """Hint the lookup side of a join by `row_count`: broadcast if small, sort-merge if large.

    Either hint stops Spark from broadcasting the other side just because its files are smaller.
    """
    return hint_shuffle_join(df) if row_count > MAX_BROADCAST_ROWS else broadcast(df)


def hint_shuffle_join_if_large(staged: DataFrame) -> DataFrame:
    """Count a staged table and hint a shuffle join if it has many rows, regardless of file size."""
    return hint_shuffle_join(staged) if staged.count() > MAX_BROADCAST_ROWS else staged


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: Names, how: str = "left"
) -> DataFrame:
    """Perform an equi-join that tolerates arbitrary key skew in `rows`.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on its partitioning. An aggregation on the join key,
    before or after the join, would prevent that. Adding the key's hash to the join condition does
    not change the result, but gives the join a dedicated shuffle.
    """
    keys = to_column_names(on)
    key_hash = f"hash({', '.join(keys)}) AS _spread"
    left = rows.selectExpr("*", key_hash)
    right = lookup.selectExpr("*", key_hash)
    return left.join(right, [*keys, "_spread"], how).drop("_spread")


def scalar_lookup(rows: DataFrame, lookup: DataFrame, on: Names) -> DataFrame:
    """Add the non-key columns of `lookup` with scalar subquery semantics, never duplicating rows.

    The columns are null if no row matches, and the job fails if several do. Spark's correlated
    subquery has the same semantics but no sort-merge plan, so it broadcasts a table of any size.
    """
    keys = to_column_names(on)
    value_cols = [name for name in lookup.columns if name not in keys]
    matches = lookup.groupBy(keys).agg(
        expr("count(*) AS _matches"),
        *[expr(f"any_value({name}) {name}") for name in value_cols],
    )
    error = (
        f"raise_error(concat_ws(' ', 'more than one row matches', {', '.join(keys)}))"
    )
    value_exprs = [
        f"if(_matches > 1, {error}, {name}) AS {name}" for name in value_cols
    ]
    return skew_safe_join(rows, matches, keys).selectExpr(*rows.columns, *value_exprs)


def join_ranges(
    points: DataFrame,
    point: str,
    ranges: DataFrame,
    first: str,
    last: str,
    on: Names = (),
) -> DataFrame:
    """Join each integer `point` to every range from `first` to `last` that contains it.

    The bounds are inclusive SQL expressions, and both sides must also match on the `on` columns.
    Each range is indexed at the finest level where it spans at most two bins, and each point
    probes one bin per level. This replaces a cross join with an equi-join, regardless of the
    number or length of the ranges.
    """
    first_bin = "shiftright(_first, {})"
    last_bin = "shiftright(_last, {})"
    level_cases = [
        f"WHEN try_subtract({last_bin.format(bits)}, {first_bin.format(bits)}) <= 1 THEN {bits}"
        for bits in _RANGE_LEVELS
    ]
    bins = f"sequence({first_bin.format('_level')}, {last_bin.format('_level')})"
    binned_ranges = (
        ranges.selectExpr("*", f"bigint({first}) AS _first", f"bigint({last}) AS _last")
        .where("_first <= _last")
        .selectExpr("*", f"CASE {' '.join(level_cases)} END AS _level")
        .selectExpr("*", f"explode({bins}) AS _cell")
    )
    probes = points.selectExpr(
        "*", f"explode(array{_RANGE_LEVELS}) AS _level"
    ).selectExpr("*", f"shiftright(bigint({point}), _level) AS _cell")
    return (
        probes.join(binned_ranges, [*to_column_names(on), "_level", "_cell"])
        .where(f"{point} BETWEEN _first AND _last")
        .drop("_level", "_cell", "_first", "_last")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
