"""Sum by high-cardinality keys while keeping the size of each task bounded.

A plain aggregation holds all keys of an input split in one hash table, and then all keys of a
shuffle partition. Both grow with the table. This module scales the number of tasks instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from skyledger.functions.columns import Names, to_column_names

ROWS_PER_TASK = 500_000


def sum_by_key(rows: DataFrame, key: Names, row_count: int) -> DataFrame:
    """Group by `key` and sum all other columns. `row_count` is the approximate input size.

    The first pass is salted with the input partition ID, which spreads a hot key across tasks.
    """
    key = to_column_names(key)
    sum_exprs = [F.sum(name).alias(name) for name in rows.columns if name not in key]
    num_partitions = max(
        row_count // ROWS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    totals_df = rows.withColumn("_source", spark_partition_id())
    for group_columns in ([*key, "_source"], key):
        totals_df = (
            totals_df.repartition(num_partitions, *group_columns)
            .groupBy(*group_columns)
            .agg(*sum_exprs)
        )
    return totals_df
