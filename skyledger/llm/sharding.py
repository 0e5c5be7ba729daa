"""Shard assignment by Maglev consistent hashing, so few rows move when the set of shards changes.

Each shard has its own preference order over the slots of a lookup table, and the shards claim their
preferred free slot in round-robin order (Eisenbud et al., "Maglev: a fast and reliable software
network load balancer", 2016). Slot counts differ by at most one between shards. The table depends
only on the parameters and is broadcast, so assigning a row takes one hash and one lookup in the JVM.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, from_json, lit, pmod, xxhash64

from skyledger.llm.documents import unique_column_name

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2_000_000


def build_lookup_table(
    shards: Iterable[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard assigned to each slot. The order of `shards` does not matter.

    `table_size` must be prime, so that every step size visits all slots. Keep it fixed when the
    shards change. Use 100 times the number of shards to keep the load imbalance to about 1%.
    """
    shards = sorted(set(shards))
    if not 0 < len(shards) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"need from 1 to table_size shards, and at most {MAX_TABLE_SIZE} slots"
        )
    if table_size < 2 or any(
        table_size % n == 0 for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"table_size {table_size} is not prime")
    preferences = {shard: _iter_preferred_slots(shard, table_size) for shard in shards}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shards), table_size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    rows: DataFrame,
    shards: Iterable[int],
    key: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add `slot` and `shard` columns to every row, without a shuffle.

    Only the `key` columns are hashed, after a cast to string. Rows with equal keys share a shard,
    including null keys, so add `text` to the key if ids are often null or duplicated.
    """
    slot_col = unique_column_name(rows, "slot")
    shard_col = unique_column_name(rows, "shard")
    entries = from_json(
        lit(json.dumps(build_lookup_table(shards, table_size))), "array<int>"
    )
    lookup_table = rows.sparkSession.tvf.posexplode(entries).toDF(slot_col, shard_col)
    key_hash = xxhash64(*[col(name).cast("string") for name in key])
    return (
        rows.withColumn(slot_col, pmod(key_hash, lit(table_size)).cast("int"))
        .join(broadcast(lookup_table), slot_col)
        .withColumns({"slot": col(slot_col), "shard": col(shard_col)})
        .drop(slot_col, shard_col)
    )


def write_shards(sharded_rows: DataFrame, output_path: str) -> None:
    """Write Parquet partitioned by `shard` to a new directory; large shards get several files."""
    sharded_rows.hint("rebalance", "shard").write.parquet(
        output_path, partitionBy="shard"
    )


def _iter_preferred_slots(shard: int, table_size: int) -> Iterator[int]:
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    step = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * step) % table_size for i in range(table_size))
