"""Find candidate mismatches between two datasets without shuffling the matching rows.

The rows of each group are hashed onto a square grid, so each belongs to one horizontal and one
vertical bucket. A bucket's checksum adds the row digests of one side and subtracts those of the
other. These sums are order-independent, account for duplicates and are partially aggregated before
the shuffle. A row whose count differs between the sides makes both of its checksums nonzero, so
only rows in two mismatched buckets need an exact comparison.

A row's digest is 120 bits derived from its SHA-256, keyed with a new random salt for each
comparison. The probability that differing rows cancel out in a bucket is therefore about 2^-120,
even for adversarial input.
"""

import math
import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from skyledger.functions.columns import Names, to_column_names

# Total bucket budget across all groups. It limits grid resolution to what one task may shuffle.
MAX_GRID_SIZE = 1 << 17

# Buckets share this many checksum slots, which bounds the broadcast of mismatched buckets
# regardless of the number of groups.
_NUM_SLOTS = 1 << 20


def compute_grid_size(rows: DataFrame, group_by: Names) -> int:
    """Return the buckets per axis that give an average group about one row per grid cell."""
    num_rows, num_groups = (
        rows.groupBy(group_by).count().agg(F.sum("count"), count("*")).first()
    )
    return (
        max(
            min(math.isqrt(num_rows // num_groups), MAX_GRID_SIZE // (2 * num_groups)),
            1,
        )
        if num_groups
        else 1
    )


def flag_candidate_mismatches(
    rows: DataFrame, group_by: Names, content: str, sign: str, grid_size: int
) -> DataFrame:
    """Add `is_suspect`, which is false only if the row's count in its group matches on both sides.

    The `group_by` columns must be non-null integers and `content` a non-null string. `sign` is a
    SQL expression that is 1 for one side and -1 for the other, and `grid_size` comes from
    `compute_grid_size`. Identical rows in a group get the same flag. `rows` is scanned twice.
    """
    keys = ", ".join(to_column_names(group_by))
    group_offset = f"pmod(xxhash64({keys}), {_NUM_SLOTS})"
    content_hash = f"xxhash64({content})"
    bucket_exprs = {
        "_across": f"({group_offset} + pmod({content_hash}, {grid_size})) % {_NUM_SLOTS}",
        "_down": f"({group_offset} + {grid_size} + pmod(shiftright({content_hash}, 32), {grid_size})) % {_NUM_SLOTS}",
    }
    bucketed = rows.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in bucket_exprs.items()]
    )

    salted_content = f"concat_ws(',', '{secrets.token_urlsafe(16)}', {keys}, {content})"
    # Hashing each half of the digest is the fastest way to convert it to an integer.
    halves = [f"xxhash64(substr(digest, {pos}, 32)) AS half{pos}" for pos in (1, 33)]
    words = [
        f"shiftright(half{pos}, {shift}) & {2**20 - 1}"
        for pos in (1, 33)
        for shift in (0, 20, 40)
    ]
    is_balanced = " AND ".join(f"sum(sign * ({word})) = 0" for word in words)
    mismatched_buckets = broadcast(
        bucketed.selectExpr(
            *bucket_exprs,
            f"{sign} AS sign",
            f"binary(sha2({salted_content}, 256)) AS digest",
        )
        .selectExpr(*bucket_exprs, "sign", *halves)
        .selectExpr("*", f"explode(array({', '.join(bucket_exprs)})) AS line")
        .groupBy("line")
        .agg(F.expr(f"{is_balanced} AS is_balanced"))
        .where("NOT is_balanced")
        .select("line")
    )
    for name in bucket_exprs:
        bucketed = bucketed.join(
            mismatched_buckets.toDF(f"{name}_upset"),
            F.expr(f"{name} = {name}_upset"),
            "left",
        )
    is_suspect = " AND ".join(f"{name}_upset IS NOT NULL" for name in bucket_exprs)
    return bucketed.select(*rows.columns, F.expr(is_suspect).alias("is_suspect"))
