"""Connected components by iterative graph contraction.

Each level range-partitions the edges into tasks of bounded size. Each task computes the local
components of its own edges, and local components that share a node become the next level's edges,
until no edges remain. A component is labeled with its lowest-hash member, so the graph shrinks by
an expected constant factor per level regardless of its diameter (Łącki, Mirrokni and
Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). The edges of a
high-degree node are split across tasks like any others.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.plans.joins import skew_safe_join
from skyledger.plans.staging import discard, stage, stage_and_count
from skyledger.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of undirected `src`-`dst` edges with string or integer IDs.

    Returns a staged table with a row for each `node` that has an edge to another node. Its
    `component` is the ID of a representative member.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    levels = []
    edges, num_edges = stage_and_count(_orient_edges(edges, 0))
    while num_edges or not levels:
        level = len(levels)
        local_components = stage(
            edges.repartitionByRange(
                max(math.ceil(num_edges / edges_per_task), 1), "src", "dst"
            )
            .selectExpr(
                "*",
                *[
                    f"{_node_rank_sql(endpoint, level)} AS {endpoint}_rank"
                    for endpoint in ("src", "dst")
                ],
            )
            .mapInArrow(
                _find_local_components, f"node {node_type}, component {node_type}"
            )
        )
        discard(edges)
        min_component = expr(
            f"min_by(component, {_node_rank_sql('component', level)}) AS component"
        )
        levels.append(stage(local_components.groupBy("node").agg(min_component)))
        overlaps = skew_safe_join(
            local_components.toDF("node", "src"), levels[-1].toDF("node", "dst"), "node"
        )
        edges, num_edges = stage_and_count(_orient_edges(overlaps, level + 1))
        discard(local_components)
    discard(edges)

    labels = levels.pop()
    for parents in reversed(levels):
        parent_labels = labels
        labels = stage(
            skew_safe_join(
                parents.toDF("node", "parent"),
                parent_labels.toDF("parent", "root"),
                "parent",
            ).selectExpr("node", "coalesce(root, parent) AS component")
        )
        discard(parents, parent_labels)
    return labels


def merge_roots(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where `root[i]` is the lowest index connected to `i`."""
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _node_rank_sql(node: str, level: int) -> str:
    return f"xxhash64({node}, {level})"


def _orient_edges(edges: DataFrame, level: int) -> DataFrame:
    """Drop self-loops, direct each edge toward its lower-hash endpoint, and deduplicate."""
    is_descending = f"{_node_rank_sql('src', level)} > {_node_rank_sql('dst', level)}"
    return (
        edges.where("src <> dst")
        .selectExpr(
            f"if({is_descending}, src, dst) AS src",
            f"if({is_descending}, dst, src) AS dst",
        )
        .distinct()
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node reachable within that partition."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    src, dst = np.argsort(rank_order)[codes].reshape(2, -1)
    root = merge_roots(np.arange(len(rank_order)), src, dst)
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
