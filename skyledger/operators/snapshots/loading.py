"""Load a text dump into typed tables, enforcing constraints and quarantining invalid rows."""

from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from skyledger.functions.clock import parse_clock
from skyledger.operators.snapshots.cells import cell_violation_sql, folded_cell
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.plans.parallel import run_in_parallel
from skyledger.plans.staging import stage
from skyledger.sources.layouts import LAYOUTS, LAYOUTS_BY_NAME, ColumnSpec, TableLayout
from skyledger.sources.literals import literal_table

OUTCOMES = ("malformed", "repeated", "conflicting", "orphaned", "loaded")


@dataclass(frozen=True)
class LoadResult:
    """The 14 typed `tables`, the `quarantine` of rejected rows, and a per-table `summary`.

    Quarantined rows are deduplicated per outcome, with their count in `copies`.
    """

    tables: dict[str, DataFrame]
    quarantine: DataFrame
    summary: DataFrame


def load_dump(dump: DataFrame) -> LoadResult:
    """Load a dump of `dataset` and `cells` rows, assigning each row the first matching outcome.

    * malformed: it has too many cells, or a cell violates its rule;
    * repeated: it is an exact duplicate of another row (every copy after the first);
    * conflicting: another remaining row has the same primary or unique key, ignoring case;
    * orphaned: a foreign key without nulls has no matching *loaded* parent row;
    * loaded: otherwise.
    """
    spark = dump.sparkSession
    table_rows = dump.where(col("dataset").isin([layout.dataset for layout in LAYOUTS]))
    row_counts = table_rows.groupBy("cells", "dataset").agg(count("*").alias("copies"))
    distinct_rows = stage(row_counts, partition_by="dataset")

    classified: dict[str, DataFrame] = {}
    sorter = TopologicalSorter(
        {layout.name: layout.parents.values() for layout in LAYOUTS}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        layouts = [LAYOUTS_BY_NAME[name] for name in ready]
        tasks = [
            partial(_classify_rows, distinct_rows, layout, classified)
            for layout in layouts
        ]
        classified |= zip(ready, run_in_parallel(spark, tasks))
        sorter.done(*ready)

    tables = {
        name: _cast_loaded_rows(rows, LAYOUTS_BY_NAME[name])
        for name, rows in classified.items()
    }
    row_outcomes = (
        union_by_name(classified.values())
        .selectExpr("*", "if(outcome = 'malformed', 0, copies - 1) AS repeats")
        .selectExpr(
            "table_name",
            "cells",
            "stack(2, outcome, copies - repeats, 'repeated', repeats) AS (outcome, copies)",
        )
        .where("copies > 0")
    )
    return LoadResult(
        tables, row_outcomes.where("outcome <> 'loaded'"), _summarize_load(row_outcomes)
    )


def _classify_rows(
    dump: DataFrame, layout: TableLayout, parents: dict[str, DataFrame]
) -> DataFrame:
    """Return the distinct rows of one table, each with the outcome of its first occurrence."""
    malformed_conditions = [f"size(cells) > {len(layout.cells)}"] + [
        f"{_cell_violation_sql(cell, position)} IS NOT NULL"
        for position, cell in enumerate(layout.cells)
    ]
    rows = dump.where(f"dataset = {layout.dataset}").selectExpr(
        "cells",
        "copies",
        f"if({' OR '.join(malformed_conditions)}, 'malformed', NULL) AS outcome",
    )
    well_formed = rows.where("outcome IS NULL")
    for columns in layout.unique_keys.values():
        key_sql = f"{_key(layout, columns)} AS key"
        duplicate_keys = (
            well_formed.selectExpr(key_sql).groupBy("key").count().where("count > 1")
        )
        rows_with_counts = skew_safe_join(
            rows.selectExpr("*", key_sql), duplicate_keys, "key"
        )
        rows = _quarantine_rows(rows_with_counts, "count > 1", "conflicting")
    for columns, parent_name in layout.parents.items():
        parent_layout = LAYOUTS_BY_NAME[parent_name]
        loaded_parents = parents[parent_name].where("outcome = 'loaded'")
        parent_keys = loaded_parents.selectExpr(
            f"{_key(parent_layout, parent_layout.key)} AS key", "true AS found"
        )
        child_rows = skew_safe_join(
            rows.selectExpr("*", f"{_key(layout, columns)} AS key"), parent_keys, "key"
        )
        not_null_conditions = [
            f"key[{index}] IS NOT NULL" for index in range(len(columns))
        ]
        rows = _quarantine_rows(
            child_rows,
            " AND ".join(["found IS NULL", *not_null_conditions]),
            "orphaned",
        )
    return stage(
        rows.selectExpr(
            f"'{layout.name}' AS table_name",
            "cells",
            "copies",
            "coalesce(outcome, 'loaded') AS outcome",
        )
    )


def _quarantine_rows(rows: DataFrame, condition: str, outcome: str) -> DataFrame:
    first_outcome_sql = f"coalesce(outcome, if({condition}, '{outcome}', NULL))"
    return rows.selectExpr("cells", "copies", f"{first_outcome_sql} AS outcome")


def _key(layout: TableLayout, columns: tuple[str, ...]) -> str:
    return f"array({', '.join(map(folded_cell, layout.positions(columns)))})"


def _cell_violation_sql(cell: ColumnSpec, position: int) -> str:
    return cell_violation_sql(
        value=f"get(cells, {position})",
        kind=f"'{cell.kind}'",
        required=str(cell.key or cell.required),
        max_length=str(cell.max_length or "NULL"),
        positive=str(cell.positive),
    )


def _cast_loaded_rows(rows: DataFrame, layout: TableLayout) -> DataFrame:
    typed_cols = [_value(cell, position) for position, cell in enumerate(layout.cells)]
    return rows.where("outcome = 'loaded'").select(*typed_cols).toDF(*layout.columns)


def _value(cell: ColumnSpec, position: int) -> Column:
    default_sql = "NULL" if cell.default is None else f"'{cell.default}'"
    value_sql = f"if(size(cells) > {position}, get(cells, {position}), {default_sql})"
    if cell.kind == "time":
        return parse_clock(expr(value_sql))
    return expr(
        {"text": value_sql, "int": f"int({value_sql})", "bool": f"{value_sql} = '1'"}[
            cell.kind
        ]
    )


def _summarize_load(rows: DataFrame) -> DataFrame:
    zero_counts = [(name, 0) for name in LAYOUTS_BY_NAME]
    return (
        union_by_name(
            [
                rows,
                literal_table(
                    rows.sparkSession, zero_counts, "table_name string, copies bigint"
                ),
            ]
        )
        .groupBy("table_name")
        .agg(
            F.sum("copies").alias("rows_read"),
            *[
                expr(f"sum(if(outcome = '{outcome}', copies, 0)) AS {outcome}")
                for outcome in OUTCOMES
            ],
        )
    )
