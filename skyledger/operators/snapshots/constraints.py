"""Validate snapshots against the keys, foreign keys, cell rules and defaults of their layouts.

Each check joins the rows to a static rules table, so one pass covers all 14 datasets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, xxhash64

from skyledger.operators.snapshots.cells import (
    CAPTURE_KEY,
    filter_expected_and_actual,
    cell_violation_sql,
    folded_cell,
    with_layout,
)
from skyledger.plans.sieves import BloomFilter
from skyledger.plans.totals import sum_by_key
from skyledger.sources.layouts import LAYOUTS, LAYOUTS_BY_NAME
from skyledger.sources.literals import literal_table

_TABLE_KEY = ["side", *CAPTURE_KEY]


def find_duplicate_keys(snapshots: DataFrame) -> DataFrame:
    """Return the primary and unique key values that are duplicated within a captured table.

    Keys are case-insensitive; those with a null or omitted cell are skipped. `versions` is the
    number of distinct rows among the `row_count` duplicates. Rows are prefiltered with a Bloom
    filter of duplicate key hashes, so the cells of the rest are neither shuffled nor kept in memory.
    """
    rows_with_rules = _join_rules(
        snapshots,
        [
            (layout.dataset, name, layout.positions(columns))
            for layout in LAYOUTS
            for name, columns in layout.unique_keys.items()
        ],
        "constraint_name string, positions array<int>",
    )
    key_cols = ["key_1", "key_2", "key_3"]
    group_cols = [*_TABLE_KEY, "constraint_name", *key_cols]
    hashed = _with_key_parts(rows_with_rules, key_cols).withColumn(
        "key_hash", xxhash64(*group_cols)
    )
    hash_counts = sum_by_key(
        hashed.selectExpr("key_hash", "1 AS uses"), "key_hash", snapshots.count()
    )
    return (
        BloomFilter(hash_counts.where("uses > 1"), "key_hash")
        .sift(hashed, "key_hash")
        .groupBy(*group_cols, "cells")
        .count()
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .where("row_count > 1")
    )


def find_rule_violations(snapshots: DataFrame) -> DataFrame:
    """Count rows per distinct cell value that violates a not-null, type, length or positive rule.

    A row with more cells than its layout is reported under the rule `width` and the column `*`.
    """
    rules = [
        (
            layout.dataset,
            position,
            cell.name,
            cell.kind,
            cell.key or cell.required,
            cell.max_length,
            cell.positive,
        )
        for layout in LAYOUTS
        for position, cell in enumerate(layout.cells)
    ]
    rule_table = literal_table(
        snapshots.sparkSession,
        rules,
        "dataset int, position int, column_name string, kind string, required boolean, "
        "max_length int, positive boolean",
    )
    # A row with too many cells gets one extra position, which matches no rule.
    cells = (
        with_layout(filter_expected_and_actual(snapshots))
        .selectExpr("*", "size(column_names) AS width")
        .selectExpr(
            "*", "explode(sequence(0, width - int(size(cells) <= width))) AS position"
        )
        .selectExpr(
            *_TABLE_KEY,
            "position",
            "if(position < width, get(cells, position), NULL) AS cell",
        )
    )
    violation_sql = cell_violation_sql(
        "cell", "kind", "required", "max_length", "positive"
    )
    return (
        cells.join(broadcast(rule_table), ["dataset", "position"], "left")
        .selectExpr(
            *_TABLE_KEY,
            "coalesce(column_name, '*') AS column_name",
            f"if(kind IS NULL, 'width', {violation_sql}) AS rule",
            "cell",
        )
        .where("rule IS NOT NULL")
        .groupBy(*_TABLE_KEY, "column_name", "rule", "cell")
        .agg(count("*").alias("row_count"))
    )


def find_orphan_rows(snapshots: DataFrame) -> DataFrame:
    """Return the foreign key values with no matching parent row in the same side and step.

    Values are case-insensitive; those with a null or omitted cell are skipped. Foreign keys whose
    parent table was not captured are not checked.
    """
    ref_cols = ["ref_1", "ref_2"]
    parent_table_key = ["side", "step_id", "parent_dataset"]
    foreign_keys = [
        (
            layout.dataset,
            columns[0],
            LAYOUTS_BY_NAME[parent].dataset,
            layout.positions(columns),
        )
        for layout in LAYOUTS
        for columns, parent in layout.parents.items()
    ]
    parent_datasets = {
        LAYOUTS_BY_NAME[name].dataset
        for layout in LAYOUTS
        for name in layout.parents.values()
    }
    # Parent primary keys use the same rule format as foreign keys, with a null column name.
    primary_keys = [
        (layout.dataset, None, layout.dataset, layout.positions(layout.key))
        for layout in LAYOUTS
        if layout.dataset in parent_datasets
    ]
    rows_with_rules = _join_rules(
        snapshots,
        foreign_keys + primary_keys,
        "column_name string, parent_dataset int, positions array<int>",
    )
    # After aggregation, a value has at most one row per foreign key, so window partitions are small.
    has_parent_sql = f"any(column_name IS NULL) OVER (PARTITION BY {', '.join(parent_table_key + ref_cols)})"
    key_counts = (
        _with_key_parts(rows_with_rules, ref_cols)
        .groupBy(*_TABLE_KEY, "column_name", *ref_cols, "parent_dataset")
        .agg(count("*").alias("row_count"))
    )
    captured_tables = snapshots.select(*_TABLE_KEY).distinct().toDF(*parent_table_key)
    return (
        key_counts.selectExpr("*", f"{has_parent_sql} AS has_parent")
        .where("NOT has_parent")
        .join(captured_tables, parent_table_key, "left_semi")
        .select(*key_counts.columns)
    )


def apply_defaults(snapshots: DataFrame) -> DataFrame:
    """Return the rows that omit trailing cells, padded with defaults. Explicit nulls are kept."""
    return (
        with_layout(filter_expected_and_actual(snapshots))
        .where("size(cells) < size(defaults)")
        .selectExpr(
            *_TABLE_KEY,
            "size(defaults) - size(cells) AS omitted",
            "concat(cells, slice(defaults, size(cells) + 1, omitted)) AS cells",
        )
    )


def _join_rules(
    snapshots: DataFrame, rules: list[tuple], rule_schema: str
) -> DataFrame:
    rule_table = literal_table(
        snapshots.sparkSession, rules, f"dataset int, {rule_schema}"
    )
    return filter_expected_and_actual(snapshots).join(broadcast(rule_table), "dataset")


def _with_key_parts(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add the lowercased cells at `positions` as `key_cols`, dropping rows where any is null."""
    key_exprs = [
        f"{folded_cell(f'get(positions, {i})')} AS {name}"
        for i, name in enumerate(key_cols)
    ]
    non_null_count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in key_cols)
    return rows.selectExpr("*", *key_exprs).where(
        f"{non_null_count_sql} = size(positions)"
    )
