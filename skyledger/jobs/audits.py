"""Data quality jobs that audit stored tables, request delivery and snapshot schema conformance."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.targets import publish_result, resolve_target_store
from skyledger.operators import audits, deliveries, integrity
from skyledger.operators.snapshots import constraints
from skyledger.plans.staging import scratch_space
from skyledger.sources.database import (
    Database,
    read_any_table,
    read_request_batches,
    read_table,
)


def audit_stored_constraints(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    constraints: str | dict[str, integrity.TableConstraints] | None = None,
) -> DataFrame:
    """Publish and return the rows of typed tables that violate a key or check constraint.

    `constraints` maps any tables in `data_dir` to their constraints, or is the path to a JSON file
    with that mapping. By default, the nine stored tables are validated against the constraints
    enforced on new rows.
    """
    if isinstance(constraints, str):
        constraints = integrity.parse_constraints(
            Path(constraints).read_text(encoding="utf-8")
        )
    reader = read_any_table if constraints else read_table
    constraints = constraints or integrity.STORED_CONSTRAINTS
    tables = {name: reader(spark, data_dir, name) for name in constraints}
    store = resolve_target_store(spark, data_dir, target)
    with scratch_space(spark):
        violations_df = integrity.find_violations(tables, constraints)
        return store.publish({"violations": violations_df}).read("violations")


def dangling_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the stored tables that have no matching parent row."""
    return audits.find_orphaned_foreign_keys(Database.open(spark, data_dir))


def route_path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where routes fail to form a contiguous, consecutively numbered path of stored legs."""
    return audits.audit_route_paths(Database.open(spark, data_dir))


def leg_symmetry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport pairs with inconsistent leg distances, along with their dependent records."""
    return audits.audit_leg_symmetry(Database.open(spark, data_dir))


def seat_conflicts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find seats sold more than once on the same flight."""
    return publish_result(
        spark, data_dir, target, "seat_conflicts", audits.seat_conflicts
    )


def crew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pilot assignments that violate the assignment rules."""
    return audits.audit_crews(Database.open(spark, data_dir))


def location_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every location in use, flagging those with multiple owners or no owner."""
    return audits.build_location_directory(Database.open(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, late, redelivered and modified requests in each batch."""
    return deliveries.audit_deliveries(read_request_batches(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary and unique keys within each snapshot table."""
    return constraints.find_duplicate_keys(read_table(spark, data_dir, "snapshot_rows"))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot cells that are missing, of the wrong type, too long or out of range."""
    return constraints.find_rule_violations(
        read_table(spark, data_dir, "snapshot_rows")
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot foreign keys that have no parent row in the same snapshot."""
    return constraints.find_orphan_rows(read_table(spark, data_dir, "snapshot_rows"))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill omitted columns in snapshot rows with their declared defaults."""
    return constraints.apply_defaults(read_table(spark, data_dir, "snapshot_rows"))
