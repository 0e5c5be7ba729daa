"""Greedy bipartite matching: claims on two keys are accepted in order if both keys are free.

A rejected claim reserves neither key, so a claim's outcome can depend on an arbitrarily long chain
of earlier claims. Two kinds of pass alternate. The first accepts every claim that is the earliest
on both of its keys; it is a plain aggregation that resolves most claims, including contention on
hot keys. The remaining claims are split once into independent chains (connected components), and
the second pass processes a bounded leading chunk of each chain sequentially.
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.plans.components import connected_components
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.plans.ordering import with_row_number
from skyledger.plans.staging import discard, stage, stage_and_count
from skyledger.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CLAIMS_PER_CHUNK = 200_000

_CLAIM_COLUMNS = ["turn", "left_key", "right_key"]


def greedy_match(claims: DataFrame, stretch: int = CLAIMS_PER_CHUNK) -> DataFrame:
    """Return the `turn` of each claim whose keys are not taken by an earlier accepted claim.

    `claims` must have a unique `turn` and non-null string columns `left_key` and `right_key`.
    """
    accepted = [stage(_find_earliest_on_both_keys(claims))]
    unresolved, _ = _remove_blocked_claims(claims, accepted[-1])
    edges = unresolved.selectExpr(
        "*", "'<' || left_key AS src", "'>' || right_key AS dst"
    )
    components = connected_components(edges.select("src", "dst"), stretch)
    claims, num_pending = stage_and_count(
        skew_safe_join(edges, components.toDF("src", "chain"), "src").select(
            "chain", *_CLAIM_COLUMNS
        )
    )
    discard(unresolved, components)

    passes = cycle(
        [partial(_match_leading_chunks, stretch=stretch), _find_earliest_on_both_keys]
    )
    while num_pending:
        accepted.append(stage(next(passes)(claims)))
        previous_claims = claims
        claims, num_pending = _remove_blocked_claims(claims, accepted[-1])
        discard(previous_claims)
    return union_by_name(accepted).select("turn")


def _find_earliest_on_both_keys(claims: DataFrame) -> DataFrame:
    left, right = (
        claims.groupBy(key).agg(F.min("turn").alias("turn"))
        for key in _CLAIM_COLUMNS[1:]
    )
    return left.join(right, "turn")


def _remove_blocked_claims(
    claims: DataFrame, accepted: DataFrame
) -> tuple[DataFrame, int]:
    remaining = claims.join(accepted, "left_key", "left_anti").join(
        accepted, "right_key", "left_anti"
    )
    return stage_and_count(remaining)


def _match_leading_chunks(claims: DataFrame, stretch: int) -> DataFrame:
    """Match the first `stretch` claims of each chain. No other claim can affect their outcome."""
    leading_claims = with_row_number(claims, "chain", ["turn"], "place").where(
        col("place") <= stretch
    )
    partitioned = leading_claims.select("chain", *_CLAIM_COLUMNS).repartition("chain")
    return partitioned.sortWithinPartitions("chain", "turn").mapInArrow(
        _match_partition, partitioned.schema
    )


def _match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_chain = None
    taken_left = set()
    taken_right = set()
    for batch in batches:
        accepted_mask = []
        for chain, _, left, right in zip(*batch.to_pydict().values()):
            if chain != current_chain:
                current_chain = chain
                taken_left = set()
                taken_right = set()
            accepted_mask.append(left not in taken_left and right not in taken_right)
            if accepted_mask[-1]:
                taken_left.add(left)
                taken_right.add(right)
        yield batch.filter(pa.array(accepted_mask, pa.bool_()))
