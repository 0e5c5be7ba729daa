"""Near-duplicate detection with SimHash fingerprints, bucketed by Golay-code keys.

Fingerprints are deduplicated first, so a large group of exact duplicates costs no more than a small
one. The distinct fingerprints are matched on their keys (see `golay`) by a sort-merge within each
task, which verifies the Hamming distance and emits a spanning forest instead of all pairs.
Oversized buckets are split beforehand, without losing any matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    row_number,
    struct,
    xxhash64,
)

from skyledger.llm.batches import map_groups, make_text_udf
from skyledger.llm.documents import document_key, serialize_other_columns
from skyledger.llm.golay import GolayKeys
from skyledger.llm.words import (
    Words,
    lengths_to_offsets,
    expand_ranges,
    concat_text_bytes,
)
from skyledger.plans.components import connected_components, merge_roots
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.plans.sieves import BloomFilter
from skyledger.plans.staging import discard, stage, stage_and_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_SIZE = 1024
KEYS_PER_CALL = 50_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased, and joined by spaces into shingles.
    A text with fewer than `shingle_words` words is one shingle. Null or blank text returns 0.
    """
    return make_text_udf(partial(_compute_fingerprints, width=shingle_words), "long")(
        text
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicate rows.

    Fingerprints within a Hamming distance of `max_distance` are connected, and `component_id` is
    the lowest id in the connected component. Texts without words form one group. Rows with a null
    id are matched like any other, and a group of only such rows has a null `component_id`.
    `bucket_size` limits the fingerprints compared under one key and does not affect the result.
    """
    doc_fingerprints = _fingerprint_documents(documents, shingle_words)
    members, staged = _assign_components(doc_fingerprints, max_distance, bucket_size)
    groups = stage(
        skew_safe_join(members, _select_representatives(members), "component").select(
            "fingerprint", "keeper"
        )
    )
    discard(*staged)
    return doc_fingerprints.join(groups, "fingerprint").select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The lowest id is kept, with nulls last. Ties are broken by a hash of the text, then of the other
    columns. Rows to drop or deduplicate are identified by key alone, and a Bloom filter of their
    ids lets the other rows skip the shuffle. A row is dropped unless it is the representative of
    some group, so it is never joined to its own group and large groups cause no skew.
    """
    doc_fingerprints = _fingerprint_documents(documents, shingle_words)
    members, staged = _assign_components(doc_fingerprints, max_distance, bucket_size)
    representatives = _select_representatives(members).selectExpr(
        "keeper AS document", "true AS is_keeper"
    )
    duplicate_keys = stage(
        union_by_name(
            [
                doc_fingerprints.selectExpr("document", "false AS is_keeper"),
                representatives,
            ]
        )
        .groupBy("document")
        .agg(
            expr("NOT any(is_keeper) AS loses"),
            expr("count_if(NOT is_keeper) AS copies"),
        )
        .where("loses OR copies > 1")
    )
    discard(doc_fingerprints, *staged)
    bloom = BloomFilter(duplicate_keys.select("document.doc_id"), "doc_id")
    # Temporarily rename the passthrough columns to avoid collisions with the helper columns.
    required_columns = ("doc_id", "text")
    rows = documents.toDF(
        *[
            name if name.lower() in required_columns else f"_{i}"
            for i, name in enumerate(documents.columns)
        ]
    )
    deduplicated = (
        bloom.sift(rows, "doc_id")
        .withColumns(
            {
                "document": document_key(),
                "place": xxhash64(serialize_other_columns("text")),
            }
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy("document").orderBy("place"))
        )
        .where("place = 1")
        .join(duplicate_keys.where("loses"), "document", "anti")
    )
    result = bloom.remainder(rows, "doc_id").union(deduplicated.select(rows.columns))
    return result.toDF(*documents.columns)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `node` and `component` for each distinct `fingerprint` that has a near duplicate."""
    if bucket_size < 2:
        raise ValueError("bucket_size must be at least 2")
    golay = GolayKeys(max_distance)

    def emit_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, key_fingerprints = golay.keys(batch["fingerprint"].to_numpy())
            yield pa.record_batch({"key": keys, "fingerprint": key_fingerprints})

    keyed = fingerprints.select("fingerprint").mapInArrow(
        emit_bucket_keys, "key long, fingerprint long"
    )
    buckets, staged = _split_oversized_buckets(keyed, max_distance, bucket_size)
    build_edges = partial(_build_spanning_edges, max_distance=max_distance)
    edges = map_groups(buckets, "key", build_edges, "src long, dst long", KEYS_PER_CALL)
    components = connected_components(edges)
    discard(*staged)
    return components


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and stage the `document` key and `fingerprint` of each row."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return stage(documents.select(document_key().alias("document"), fingerprint))


def _assign_components(
    doc_fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each distinct `fingerprint` with its `first` row and `component`.

    Also returns the staged DataFrames, for the caller to discard.
    """
    sort_key = struct(isnull("document.doc_id").alias("is_unnamed"), "document")
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = cluster_fingerprints(distinct_fingerprints, max_distance, bucket_size)
    members = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    return members, [distinct_fingerprints, components]


def _select_representatives(members: DataFrame) -> DataFrame:
    """Return each `component` with the document key of its representative row, as `keeper`."""
    return members.groupBy("component").agg(F.min("first")["document"].alias("keeper"))


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = Words.of(texts, lower=True)
    word_bytes, offsets = concat_text_bytes(words.values)
    normalized = np.insert(
        np.frombuffer(word_bytes, np.uint8), offsets[1:], ord(" ")
    ).tobytes()
    offsets += np.arange(len(offsets))

    nonempty_idx = np.flatnonzero(words.counts())
    widths = np.minimum(words.counts()[nonempty_idx], width)
    shingle_counts = words.counts()[nonempty_idx] - widths + 1
    text_idx, starts = expand_ranges(words.bounds[nonempty_idx], shingle_counts)
    byte_ranges = zip(
        offsets[starts].tolist(),
        (offsets[starts + widths[text_idx]] - 1).tolist(),
        strict=True,
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(normalized[a:b], HASH_SEED) for a, b in byte_ranges),
        np.uint64,
        len(starts),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    shingle_offsets = lengths_to_offsets(shingle_counts)[:-1]
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        fingerprints[nonempty_idx] |= (2 * bit_counts > shingle_counts).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _split_oversized_buckets(
    keyed: DataFrame, max_distance: int, bucket_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split buckets with over `bucket_size` fingerprints; also return the staged DataFrames.

    The bits that vary within an oversized bucket are assigned round-robin to `max_distance` + 1
    masks. Near-duplicate fingerprints agree under at least one mask, so each mask gives a finer
    key. Splitting stops at the latest when only `max_distance` bits vary, which leaves at most
    2^`max_distance` fingerprints.
    """
    num_masks = max_distance + 1
    varying_bits_expr = "filter(sequence(0, 63), bit -> bit_get(varying, bit) = 1)"
    mask_bits_expr = (
        f"filter({varying_bits_expr}, (bit, at) -> at % {num_masks} = part)"
    )
    mask_expr = (
        f"aggregate({mask_bits_expr}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    )
    final_buckets, staged = [], []
    while True:
        oversized, num_oversized = stage_and_count(
            keyed.groupBy("key")
            .agg(
                expr("count(*) AS size"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .where(f"size > {bucket_size} AND bit_count(varying) >= {num_masks}")
            .selectExpr(
                "key",
                f"transform(sequence(0, {num_masks - 1}), part -> {mask_expr}) AS masks",
            )
        )
        staged.append(oversized)
        if not num_oversized:
            return union_by_name([*final_buckets, keyed]), staged
        staged.append(with_masks := stage(keyed.join(oversized, "key", "left")))
        final_buckets.append(with_masks.where("masks IS NULL").drop("masks"))
        keyed = with_masks.selectExpr("*", "explode(masks) AS mask").selectExpr(
            "xxhash64(key, mask, fingerprint & mask) AS key", "fingerprint"
        )


def _build_spanning_edges(buckets: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Emit an edge from each fingerprint to the root of its connected component in the bucket."""
    keys = buckets["key"].to_numpy()
    fingerprints = buckets["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    bucket_end = np.searchsorted(keys, keys, "right")
    roots = np.arange(len(keys))
    rows, offset = roots.copy(), 1
    while len(rows := rows[rows + offset < bucket_end[rows]]):
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = merge_roots(roots, matches, matches + offset)
        offset += 1
    is_non_root = roots != np.arange(len(keys))
    return pa.record_batch(
        {"src": fingerprints[is_non_root], "dst": fingerprints[roots[is_non_root]]}
    )
