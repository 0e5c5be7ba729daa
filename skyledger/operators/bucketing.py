"""Bucket the large tables by their join keys once, so downstream jobs can avoid a shuffle."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, zeroifnull

from skyledger.plans.parallel import run_in_parallel
from skyledger.sources.database import Database
from skyledger.sources.files import BucketSpec
from skyledger.sources.literals import literal_table
from skyledger.sources.tables import Table

# Each group maps table names to join keys. Its tables are joined, so they need equal bucket counts.
BUCKETED_TABLE_GROUPS = (
    {"tickets": "carrier", "flights": "flight_id"},
    {"persons": "person_id", "pilots": "person_id"},
)
ROWS_PER_BUCKET = 4_000_000
MIN_BUCKETS = 8

_SUMMARY_SCHEMA = (
    "table_name string, bucket_key string, buckets int, row_count bigint, largest_bucket bigint, "
    "is_bucketed boolean"
)


def bucket_tables(
    db: Database, rows_per_bucket: int = ROWS_PER_BUCKET
) -> tuple[dict[str, Table], DataFrame]:
    """Bucket the tables in `BUCKETED_TABLE_GROUPS`, returning the updated tables and a summary.

    Buckets hold up to roughly `rows_per_bucket` rows. One task reads a whole bucket, and Spark
    cannot split it as it can a skewed shuffle partition. A table is therefore left unbucketed if a
    hot key would make any bucket more than twice that size.
    """
    tables, summary_rows = {}, []
    for join_keys in BUCKETED_TABLE_GROUPS:
        max_row_count = max(
            run_in_parallel(db.spark, [db.table(name).count for name in join_keys])
        )
        num_buckets = max(
            1 << (max_row_count // rows_per_bucket).bit_length(), MIN_BUCKETS
        )
        bucket_specs = {
            name: BucketSpec(key, num_buckets) for name, key in join_keys.items()
        }
        size_tasks = [
            partial(_get_bucket_sizes, db.table(name), spec)
            for name, spec in bucket_specs.items()
        ]
        for (name, buckets), sizes in zip(
            bucket_specs.items(), run_in_parallel(db.spark, size_tasks)
        ):
            is_balanced = sizes[1] <= 2 * rows_per_bucket
            summary_rows.append((name, *buckets, *sizes, is_balanced))
            files = db.stored(name).files
            if is_balanced and files.buckets != buckets:
                tables[name] = Table(
                    replace(files, paths=(), buckets=buckets), db.table(name)
                )
            elif not is_balanced:
                tables[name] = replace(
                    db.stored(name), files=replace(files, buckets=None)
                )
    return tables, literal_table(db.spark, summary_rows, _SUMMARY_SCHEMA)


def _get_bucket_sizes(table: DataFrame, buckets: BucketSpec) -> tuple[int, int]:
    """Return the total row count and the row count of the largest bucket."""
    sizes_df = table.groupBy(pmod(F.hash(buckets.key), lit(buckets.count))).count()
    return tuple(
        sizes_df.agg(zeroifnull(F.sum("count")), zeroifnull(F.max("count"))).first()
    )
