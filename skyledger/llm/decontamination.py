"""Benchmark contamination detection using a prefix-filtered set containment join.

A *probe* is a window of a benchmark item's words, represented as a set of shingles. A document
window of the same length *contains* the probe if it has at least a given fraction of that set. The
filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
2008:

* Prefix filter: shingles are ordered by corpus frequency, rarest first. A window that needs `r` of
  a probe's `n` shingles must have one of the `n - r + 1` rarest, so only that *prefix* is joined.
* Length filter: the document must have at least `r` shingles.
* Positional filter: all shared shingles sort at or after the rarest shared one, so the window must
  have `r` shingles from that point in the order onwards.

Remaining candidates are verified against the shingle text. Both sides of the join stay distributed:
only bounded-size sketches are broadcast, and the corpus scan emits only the context around prefix
shingles.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    floor,
    least,
    lit,
    log2,
    sha2,
    size,
    sort_array,
    to_json,
    unhex,
)

from skyledger.llm.batches import map_text_batches, struct_array, make_text_udf
from skyledger.llm.documents import (
    DOCUMENT_KEY_DDL,
    SPANS_TYPE,
    document_key,
    select_keyed_texts,
    merge_spans,
    unique_column_name,
    join_document_results,
    count_span_words,
)
from skyledger.llm.sketches import (
    build_bloom_filter,
    might_contain,
    build_slot_table,
    lookup_slot_values,
)
from skyledger.llm.words import Words, lengths_to_offsets, expand_ranges, rolling_hashes
from skyledger.plans.joins import skew_safe_join
from skyledger.plans.staging import discard, stage

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MIN_HIT_PERCENT = 5
CANDIDATES_PER_BATCH = 2048

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float | None = None,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Annotate each row with its overlap with `benchmark`, a table of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every
    window of `window_words` words in an item is a probe; a shorter non-empty item is a single
    probe. A probe matches where it occurs verbatim or, if `min_containment` is set (e.g. 0.8),
    wherever that containment threshold is met.

    Adds `n_words`, `hits` (matched word ranges), `n_hit` (matched word count), `item_ids` (sorted
    strings) and `contaminated` (true if there are hits covering at least `min_hit_percent` of the
    words). Texts without words never match, and rows with null or duplicate IDs are evaluated like
    any other. Items sharing an ID count as one. An item with a null ID can match but is not listed.
    """
    results = _findings(
        documents, benchmark, window_words, shingle_words, min_containment
    )
    word_count_udf = make_text_udf(
        lambda texts: pa.array(Words.of(texts, SEPARATORS).counts()), "long"
    )
    with_word_counts = documents.withColumn("n_words", word_count_udf("text"))
    return (
        join_document_results(with_word_counts, results.drop("n_words"))
        .withColumns(
            {
                "hits": coalesce("hits", array().cast(SPANS_TYPE)),
                "n_hit": coalesce("n_hit", lit(0)),
                "item_ids": coalesce("item_ids", array().cast("array<string>")),
            }
        )
        .withColumn("contaminated", expr(_is_contaminated(min_hit_percent)))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float | None = None,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `measure_contamination` would flag, leaving the rest unchanged."""
    results = _findings(
        documents, benchmark, window_words, shingle_words, min_containment
    )
    key_col = unique_column_name(documents, "key")
    # Stage the keys so Spark knows their size and can avoid shuffling the texts when it is small.
    contaminated = stage(
        results.where(_is_contaminated(min_hit_percent)).select("document")
    )
    discard(results)
    keyed = documents.withColumn(key_col, document_key())
    return keyed.join(contaminated.toDF(key_col), key_col, "anti").drop(key_col)


def _is_contaminated(min_hit_percent: int) -> str:
    return f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"


def _findings(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float | None,
) -> DataFrame:
    """Return a staged table of `n_words`, `hits`, `n_hit` and `item_ids` per matched `document`."""
    if min_containment is not None and not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    width = min(shingle_words, window_words)
    texts = select_keyed_texts(documents)
    rarity, lengths = _build_rarity_table(texts, benchmark, window_words, width)
    probes = stage(_build_probes(benchmark, window_words, width, rarity))
    prefixes = stage(_build_prefix_index(probes, min_containment or 1))

    extract_contexts = partial(
        _extract_shingle_contexts,
        lengths=lengths,
        rarity=rarity,
        prefixes=build_bloom_filter(prefixes, "token"),
    )
    schema = (
        f"{DOCUMENT_KEY_DDL}, n_words long, token long, at long, around_at long, around array<binary>, "
        "follows array<boolean>"
    )
    verified = _verify_containment(
        map_text_batches(texts, extract_contexts, schema).join(prefixes, "token")
    )
    matches = stage(verified if min_containment else verified.where("is_verbatim"))

    matched_probes = matches.select("document", "n_words", "probe").distinct()
    matched_items = (
        skew_safe_join(
            matched_probes,
            probes.select("probe", "item_id").distinct(),
            "probe",
            "inner",
        )
        .groupBy("document", "n_words")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hits = merge_spans(matches, "hits").withColumn("n_hit", count_span_words("hits"))
    results = stage(hits.join(matched_items, "document"))
    discard(probes, prefixes, matches)
    return results


def _build_rarity_table(
    texts: DataFrame, benchmark: DataFrame, window_words: int, width: int
) -> tuple[Broadcast, dict[int, int]]:
    """Build a lookup table of each benchmark shingle's corpus frequency, bucketed by log2.

    Also returns the maximum number of shingles per probe for each shingle width; an item shorter
    than `width` becomes a single narrower shingle.
    """
    items = _shingle_benchmark(benchmark, width, None)
    max_probe_length = least(F.max(size("tokens")), lit(window_words - width + 1))
    lengths = dict(items.groupBy("width").agg(max_probe_length).collect())
    benchmark_tokens = items.selectExpr("explode(tokens) AS token").distinct()
    bloom = build_bloom_filter(benchmark_tokens, "token")

    def count_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words.of(batch["text"], SEPARATORS, lower=True)
        hashes = words.hashes()
        for width in lengths:
            tokens = _encode_shingles(
                rolling_hashes(hashes, width)[words.windows(width)[1]], None
            )
            tokens, counts = np.unique(
                tokens[might_contain(bloom, tokens)], return_counts=True
            )
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    counts = (
        map_text_batches(texts.select("text"), count_shingles, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
        .join(benchmark_tokens, "token", "semi")
    )
    return (
        build_slot_table(counts, "token", floor(log2(F.max("count"))) + 1, np.maximum),
        lengths,
    )


def _encode_shingles(hashes: np.ndarray, rarity: Broadcast | None) -> np.ndarray:
    """Encode shingles as integers that sort rarest first: a frequency bucket above 56 hash bits."""
    tokens = hashes >> 8
    return (
        tokens if rarity is None else lookup_slot_values(rarity, tokens) << 56 | tokens
    )


def _build_shingle_texts(
    words: Words, starts: np.ndarray, widths: np.ndarray
) -> pa.BinaryArray:
    shingle_words = words.values.take(expand_ranges(starts, widths)[1]).cast(
        pa.binary()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(widths), shingle_words), b" "
    )


def _shingle_benchmark(
    benchmark: DataFrame, width: int, rarity: Broadcast | None
) -> DataFrame:
    """Return the shingle `width`, `shingles` and `tokens` of each item that has words."""

    def shingle_texts(texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, SEPARATORS, lower=True)
        widths = np.clip(words.counts(), 1, width)
        counts = words.counts() - widths + 1
        item_idx, starts = expand_ranges(words.bounds[:-1], counts)
        word_hashes = words.hashes()
        hashes = np.zeros(len(starts), np.uint64)
        for shingle_width in np.unique(widths).tolist():
            mask = widths[item_idx] == shingle_width
            hashes[mask] = rolling_hashes(word_hashes, shingle_width)[starts[mask]]
        group_by_item = partial(pa.ListArray.from_arrays, lengths_to_offsets(counts))
        return struct_array(
            width=widths,
            shingles=group_by_item(
                _build_shingle_texts(words, starts, widths[item_idx])
            ),
            tokens=group_by_item(_encode_shingles(hashes, rarity).view(np.int64)),
        )

    shingle_udf = make_text_udf(
        shingle_texts, "width long, shingles array<binary>, tokens array<long>"
    )
    return (
        benchmark.select(
            col("item_id").cast("string"), shingle_udf("text").alias("item")
        )
        .select("item_id", "item.*")
        .where("size(tokens) > 0")
    )


def _build_probes(
    benchmark: DataFrame, window_words: int, width: int, rarity: Broadcast
) -> DataFrame:
    """Return one row per sliding window of each item, with its content hash as `probe`."""
    probe_length = window_words - width + 1
    return (
        _shingle_benchmark(benchmark, width, rarity)
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(tokens) - {probe_length} + 1, 1))) AS at",
        )
        .withColumns(
            {
                name: F.slice(name, col("at"), probe_length)
                for name in ("shingles", "tokens")
            }
        )
        .withColumn("probe", unhex(sha2(to_json("shingles"), 256)))
        .drop("at")
    )


def _build_prefix_index(probes: DataFrame, min_containment: float) -> DataFrame:
    """Return one row per prefix `token` of each distinct probe; `needed` is the minimum overlap."""
    size_expr = "size(array_distinct(shingles))"
    prefix_expr = (
        f"slice(sort_array(array_distinct(tokens)), 1, {size_expr} - needed + 1)"
    )
    return (
        probes.drop("item_id")
        .distinct()
        .selectExpr("*", f"int(ceil({size_expr} * {min_containment:.9f})) AS needed")
        .selectExpr(
            "probe", "width", "shingles", "needed", f"explode({prefix_expr}) AS token"
        )
    )


def _extract_shingle_contexts(
    batch: pa.RecordBatch,
    lengths: Mapping[int, int],
    rarity: Broadcast,
    prefixes: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle that passes the prefix Bloom filter, along with its context.

    `around` holds the neighbouring shingles that the same probe could span, and `follows` flags
    those that sort at or after the candidate in rarity order.
    """
    words = Words.of(batch["text"], SEPARATORS, lower=True)
    word_hashes = words.hashes()
    for width, probe_length in lengths.items():
        hashes = rolling_hashes(word_hashes, width)
        doc_idx, positions = words.windows(width)
        candidates = np.flatnonzero(
            might_contain(prefixes, _encode_shingles(hashes[positions], None))
        )
        for chunk in np.array_split(
            candidates, len(candidates) // CANDIDATES_PER_BATCH + 1
        ):
            columns = _build_context_columns(
                words,
                hashes,
                doc_idx[chunk],
                positions[chunk],
                width,
                probe_length,
                rarity,
            )
            yield pa.record_batch(
                {"document": batch["document"].take(doc_idx[chunk]), **columns}
            )


def _build_context_columns(
    words: Words,
    hashes: np.ndarray,
    doc_idx: np.ndarray,
    positions: np.ndarray,
    width: int,
    probe_length: int,
    rarity: Broadcast,
) -> dict[str, np.ndarray | pa.Array]:
    starts = np.maximum(positions - probe_length + 1, words.bounds[doc_idx])
    counts = (
        np.minimum(positions + probe_length, words.bounds[doc_idx + 1] - width + 1)
        - starts
    )
    candidate_idx, context_pos = expand_ranges(starts, counts)
    tokens = _encode_shingles(hashes[positions], rarity)
    group_by_shingle = partial(pa.ListArray.from_arrays, lengths_to_offsets(counts))
    return {
        "n_words": words.counts()[doc_idx],
        "token": tokens.view(np.int64),
        "at": positions - starts,
        "around_at": starts - words.bounds[doc_idx],
        "around": group_by_shingle(
            _build_shingle_texts(words, context_pos, np.full(len(context_pos), width))
        ),
        "follows": group_by_shingle(
            _encode_shingles(hashes[context_pos], rarity) >= tokens[candidate_idx]
        ),
    }


def _verify_containment(candidates: DataFrame) -> DataFrame:
    """Return the probe-length windows around candidate shingles that contain their probe.

    A document shorter than the probe is treated as a single window.
    """
    offsets = "sequence(greatest(at - length + 1, 0), least(at, size(around) - length))"
    max_overlap = "size(array_remove(slice(follows, int(offset) + 1, length), false))"
    return (
        candidates.where("n_words - width + 1 >= needed")
        .selectExpr("*", "least(size(shingles), size(around)) AS length")
        .selectExpr(
            "*",
            f"explode(filter({offsets}, offset -> {max_overlap} >= needed)) AS offset",
        )
        .selectExpr("*", "slice(around, int(offset) + 1, length) AS stretch")
        .where("size(array_intersect(stretch, shingles)) >= needed")
        .selectExpr(
            "document",
            "n_words",
            "probe",
            "around_at + offset AS start",
            "around_at + offset + length + width - 1 AS end",
            "stretch = shingles AS is_verbatim",
        )
    )
