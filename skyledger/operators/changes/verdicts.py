"""Shared helpers for change operators: request selection, lookups, validation and reporting."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, struct

from skyledger.functions.columns import Names, to_join_key_mapping
from skyledger.plans.joins import skew_safe_join, scalar_lookup
from skyledger.plans.staging import discard, stage
from skyledger.sources.database import Database
from skyledger.sources.schemas import OPERATION_ARGUMENTS
from skyledger.sources.tables import Table


@dataclass(frozen=True)
class ChangeResult:
    """The result of a bulk change.

    `tables` holds each modified table, with its edits. `outcomes` has one row per request, with a
    `status` and, unless applied, a `reason`. `effects` describes the affected rows for operations
    where one request can modify many rows.
    """

    tables: dict[str, Table]
    outcomes: DataFrame | None = None
    effects: DataFrame | None = None


Operator = Callable[[Database, DataFrame], ChangeResult]


def get_operation_requests(requests: DataFrame, operation: str) -> DataFrame:
    """Return `request_seq` and arguments for `operation` requests, deduplicating redeliveries."""
    op_requests = requests.where(f"operation = '{operation}'")
    return op_requests.selectExpr(
        "request_seq", *OPERATION_ARGUMENTS[operation]
    ).distinct()


def match(
    requests: DataFrame,
    table: DataFrame,
    on: Names | Mapping[str, str],
    *columns: str,
    **aliased_exprs: str,
) -> DataFrame:
    """Look up columns of `table` for each request by case-insensitive key; null if unmatched.

    `on` gives the join keys, mapping request arguments to stored columns where their names differ.
    A request that matches multiple rows fails the job. `aliased_exprs` maps output column names to
    SQL expressions. To shuffle only the referenced rows, take `table` from a prefiltered database.
    """
    left_key_exprs, right_key_exprs, join_keys = _build_lowercase_join_keys(on)
    value_exprs = [
        *columns,
        *[f"{expr} AS {name}" for name, expr in aliased_exprs.items()],
    ]
    lookup = table.selectExpr(*right_key_exprs, *value_exprs)
    return scalar_lookup(
        requests.selectExpr("*", *left_key_exprs), lookup, join_keys
    ).drop(*join_keys)


def with_exists_flag(
    requests: DataFrame,
    table: DataFrame,
    on: Names | Mapping[str, str],
    flag_column: str,
) -> DataFrame:
    """Add `flag_column`, true if any row of `table` matches the request's keys, ignoring case."""
    left_key_exprs, right_key_exprs, join_keys = _build_lowercase_join_keys(on)
    existing_keys = (
        table.selectExpr(*right_key_exprs).distinct().selectExpr("*", "true AS _found")
    )
    return skew_safe_join(
        requests.selectExpr("*", *left_key_exprs), existing_keys, join_keys
    ).selectExpr(*requests.columns, f"_found IS NOT NULL AS {flag_column}")


def deduplicate_ignore_case(table: DataFrame, column: str) -> DataFrame:
    """Deduplicate on `column` ignoring case, for `match`, keeping the first row in sort order."""
    other_columns = [name for name in table.columns if name != column]
    first_row = F.min(struct(column, *other_columns)).alias("first")
    return table.groupBy(lower(column)).agg(first_row).select("first.*")


def _build_lowercase_join_keys(
    on: Names | Mapping[str, str],
) -> tuple[list[str], list[str], list[str]]:
    key_mapping = to_join_key_mapping(on)
    left_key_exprs = [f"lower({left_key}) AS _{left_key}" for left_key in key_mapping]
    right_key_exprs = [
        f"lower({right_key}) AS _{left_key}"
        for left_key, right_key in key_mapping.items()
    ]
    return left_key_exprs, right_key_exprs, [f"_{left_key}" for left_key in key_mapping]


def required_text_rules(**max_lengths: int) -> dict[str, str]:
    """Build rules requiring each text argument to be non-null and within its maximum length."""
    return {
        f"{name} is missing or longer than {max_length} characters": f"length({name}) <= {max_length}"
        for name, max_length in max_lengths.items()
    }


def optional_text_rules(**max_lengths: int) -> dict[str, str]:
    """Build rules requiring each text argument to be null or within its maximum length."""
    return {
        f"{name} is longer than {max_length} characters": f"{name} IS NULL OR length({name}) <= {max_length}"
        for name, max_length in max_lengths.items()
    }


def check_rules(requests: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add a `reason` column with the first rule that each request fails, or null if it is valid.

    `rules` maps each reason to a SQL condition that must be true; a null result counts as failure.
    """
    return requests.selectExpr("*", f"{first_failed_rule_sql(rules)} AS reason")


def first_failed_rule_sql(rules: Mapping[str, str]) -> str:
    """Build a SQL expression for the reason of the first failed rule, or null if all pass."""
    branches = [
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in rules.items()
    ]
    return f"CASE {' '.join(branches)} END"


def reject_key_conflicts(
    checked_requests: DataFrame, claims: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Reject each valid request that shares a unique key with an earlier valid one, applied or not.

    `claims` maps a rejection reason to the SQL expressions of a unique key; a key with a null part
    never conflicts. The earliest request per key is found by an aggregation, which reduces hot
    keys before the shuffle, and is joined back on the unique `request_seq`. The verdicts are
    staged because every changed table depends on them.
    """
    requests = checked_requests = stage(checked_requests)
    conflict_branches = []
    for index, (reason, key_exprs) in enumerate(claims.items()):
        eligible_sql = " AND ".join(
            ["reason IS NULL", *[f"{expr} IS NOT NULL" for expr in key_exprs]]
        )
        first_requests = (
            checked_requests.where(eligible_sql)
            .groupBy(
                *[F.expr(f"{expr} AS _part{i}") for i, expr in enumerate(key_exprs)]
            )
            .agg(F.expr("min(request_seq) AS request_seq"))
            .selectExpr("request_seq", f"true AS _won{index}")
        )
        requests = requests.join(first_requests, "request_seq", "left")
        conflict_branches.append(
            f"WHEN {eligible_sql} AND _won{index} IS NULL THEN '{reason}'"
        )
    passthrough_columns = [
        name for name in checked_requests.columns if name != "reason"
    ]
    verdicts = stage(
        requests.selectExpr(
            *passthrough_columns,
            f"CASE {' '.join(conflict_branches)} ELSE reason END AS reason",
        )
    )
    discard(checked_requests)
    return verdicts


def validate_requests(
    requests: DataFrame, rules: Mapping[str, str], claims: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Validate requests with `check_rules`, then `reject_key_conflicts`."""
    return reject_key_conflicts(check_rules(requests, rules), claims)


def applied(verdicts: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return verdicts.where("reason IS NULL")


def outcomes(verdicts: DataFrame, **details: str) -> DataFrame:
    """Return each request's status, reason and `details` (SQL expressions, null if rejected)."""
    return verdicts.selectExpr(
        "request_seq",
        "if(reason IS NULL, 'applied', 'rejected') AS status",
        "reason",
        *[
            f"if(reason IS NULL, {expr}, NULL) AS {name}"
            for name, expr in details.items()
        ],
    )


def with_operation_name(results: DataFrame, operation: str) -> DataFrame:
    """Add an `operation` column to outcomes, for a table that combines several operations."""
    operation_sql = f"'{operation}' AS operation"
    return results.selectExpr("request_seq", operation_sql, "* EXCEPT (request_seq)")
