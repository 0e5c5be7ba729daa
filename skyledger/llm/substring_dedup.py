"""Exact substring deduplication across documents, with one FM-index per shard.

Long passages that already occur in an earlier document are removed. Searching every document in
every shard would be quadratic, so the data is sharded by content. The *anchor* of a word window is
its minimizer, the lowest hash of the short n-grams inside it, so equal windows have equal anchors.
Adjacent windows usually share an anchor and together form a *passage*.

1. An aggregation finds the anchors that occur in several documents. Only their passages can contain
   a duplicate.
2. Identical passages are grouped by a cryptographic digest of their words, and the text of only one
   is fetched. The fast hashes are used only for routing and never decide which words are removed.
3. The aggregation also counts the distinct passages per anchor. Passages of a *hot* anchor, such as
   boilerplate in many different contexts, are split into single windows, which are distributed
   across all shards by their own hashes to avoid skew.
4. Each shard indexes the passages of its anchors, queries the index with them for their documents,
   and reports where the matching statistics reach the threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, first, struct

from skyledger.llm.batches import (
    map_groups,
    map_text_batches,
    struct_array,
    make_text_udf,
)
from skyledger.llm.documents import (
    DOCUMENT_KEY_DDL,
    SPANS_TYPE,
    select_keyed_texts,
    merge_spans,
    prevent_pushdown,
    serialize_other_columns,
    with_struct_fields,
    join_document_results,
    count_span_words,
)
from skyledger.llm.fm_index import FMIndex
from skyledger.llm.sketches import build_bloom_filter, might_contain
from skyledger.llm.words import (
    WHITESPACE,
    Words,
    lengths_to_offsets,
    expand_ranges,
    mix_hash64,
    rolling_hashes,
)
from skyledger.plans.staging import discard, stage

MIN_WORDS = 50
HOT_ANCHOR_THRESHOLD = 128
PASSAGES_PER_SHARD = 4096

_PASSAGE_SCHEMA = "anchor long, content binary"
_DOC_RANGE_SCHEMA = "first_doc long, last_doc long"
_FIRST_OCCURRENCE_EXPR = "min((document, start, length)) AS first"


def remove_repeated_substrings(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    passages_per_shard: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Remove from each `text` every run of `min_words` words that also occurs in a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly, always against the original texts.
    Adds `n_words` (before removal), `n_removed` and the `removed` word ranges. Remaining words keep
    their whitespace, and texts without duplicates, including nulls, are returned unchanged.

    Every row is returned. Duplicates within one document, or between rows with the same id, are
    kept. Rows with a null id are neither modified nor matched against. An anchor with more than
    `crowd` distinct passages is treated as hot and split, and each shard holds about
    `passages_per_shard` passages; neither setting affects the result.
    """
    spans = find_repeated_spans(documents, min_words, crowd, passages_per_shard)
    with_spans = join_document_results(documents, merge_spans(spans, "removed"))
    with_spans = with_spans.withColumn(
        "removed", coalesce("removed", array().cast(SPANS_TYPE))
    )
    cleaned = make_text_udf(_remove_spans, "text string, n_words long")(
        "text", "removed"
    )
    return with_struct_fields(with_spans, prevent_pushdown(cleaned)).withColumn(
        "n_removed", count_span_words("removed")
    )


def find_repeated_spans(
    documents: DataFrame, min_words: int, crowd: int, passages_per_shard: int
) -> DataFrame:
    """Return the `document` key, `start` and `end` of repeated word ranges, which may overlap."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    occurrences = find_shared_passages(documents, min_words, crowd)
    parts = build_search_parts(occurrences, min_words)
    fetch_requests = (
        parts.groupBy("anchor", "content", "is_split")
        .agg(expr(_FIRST_OCCURRENCE_EXPR), F.max("last_doc").alias("last_doc"))
        .select("*", "first.*", col("first.document.doc_id").alias("first_doc"))
        .where("NOT is_split OR first_doc < last_doc")
        .groupBy("document")
        .agg(
            expr(
                "collect_list((anchor, content, first_doc, last_doc, start, length)) wanted"
            )
        )
    )
    # Keep the other columns so that this join and the final one reuse one shuffle of the texts.
    source_docs = (
        join_document_results(documents, fetch_requests)
        .where("wanted IS NOT NULL")
        .select(
            "text", "wanted", serialize_other_columns("text", "wanted").alias("unused")
        )
    )
    matches = map_groups(
        map_text_batches(
            source_docs,
            _fetch_passages,
            f"{_PASSAGE_SCHEMA}, {_DOC_RANGE_SCHEMA}, text binary",
        ),
        "anchor",
        partial(_search_shard, min_words=min_words),
        f"{_PASSAGE_SCHEMA}, first_doc long, in_later_docs boolean, low long, high long",
        passages_per_shard,
    )
    match_expr = "(first_doc, in_later_docs, shift + low AS low, shift + high AS high)"
    passage_matches = (
        parts.join(matches, ["anchor", "content"])
        .groupBy("passage")
        .agg(expr(f"collect_list({match_expr}) AS matches"))
    )
    doc_matches = expr(
        "filter(matches, it -> it.in_later_docs = (document.doc_id > it.first_doc))"
    )
    return (
        occurrences.join(
            passage_matches.select("passage.*", "matches"), ["anchor", "content"]
        )
        .withColumn("own", doc_matches)
        .where("size(own) > 0")
        .selectExpr(
            "document", "start + array_min(own.low)", "start + array_max(own.high)"
        )
        .toDF("document", "start", "end")
    )


def find_shared_passages(documents: DataFrame, min_words: int, crowd: int) -> DataFrame:
    """Return the occurrences of passages whose anchor appears in more than one document.

    For a hot anchor, at least one occurrence of each passage has `windows` populated.
    """
    texts = select_keyed_texts(documents.where("doc_id IS NOT NULL"))
    shared_anchors = stage(
        map_text_batches(
            texts,
            partial(_emit_anchors, width=min_words),
            "doc_id long, anchor long, hash long",
        )
        .groupBy("anchor", "hash")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .groupBy("anchor")
        .agg(
            expr("min(first_doc) < max(last_doc) AS is_shared"),
            expr(f"count(*) > {crowd} AS is_crowded"),
        )
        .where("is_shared")
    )
    hot_anchor_bloom = build_bloom_filter(shared_anchors.where("is_crowded"), "anchor")
    schema = f"{DOCUMENT_KEY_DDL}, {_PASSAGE_SCHEMA}, start int, length int, windows array<struct<{_PASSAGE_SCHEMA}>>"
    passages = map_text_batches(
        texts,
        partial(_emit_occurrences, width=min_words, crowded=hot_anchor_bloom),
        schema,
    )
    occurrences = stage(passages.join(shared_anchors, "anchor", "semi"))
    discard(shared_anchors)
    return occurrences


def build_search_parts(occurrences: DataFrame, min_words: int) -> DataFrame:
    """Expand each distinct `passage` into search parts: itself, or its windows at offset `shift`."""
    passages = stage(
        occurrences.groupBy(struct("anchor", "content").alias("passage")).agg(
            expr(_FIRST_OCCURRENCE_EXPR),
            F.max("document.doc_id").alias("last_doc"),
            first("windows", ignorenulls=True).alias("windows"),
        )
    )
    return passages.selectExpr(
        "*", "posexplode(coalesce(windows, array(passage))) AS (shift, part)"
    ).selectExpr(
        "passage",
        "shift",
        "part.*",
        "windows IS NOT NULL AS is_split",
        "first.document",
        "first.start + shift AS start",
        f"if(windows IS NULL, first.length, {min_words}) AS length",
        "last_doc",
    )


def _split_into_passages(
    words: Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Group the windows of each text into passages of fewer than 2 * `width` words.

    Returns the text index, first word index, window count and anchor of each passage.
    """
    text_idx, starts = words.windows(width)
    ngram_size = max(width // 4, 1)
    anchors = _sliding_window_min(
        rolling_hashes(hashes, ngram_size), width - ngram_size + 1
    )[starts]

    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (text_idx[1:] != text_idx[:-1])
    # Repetitive text can keep the same anchor indefinitely, so split long runs into chunks.
    run_starts = np.flatnonzero(is_run_start)
    run_idx, chunk_idx = expand_ranges(
        np.zeros_like(run_starts), -(-np.diff(run_starts, append=len(starts)) // width)
    )
    first_window = run_starts[run_idx] + chunk_idx * width
    return (
        text_idx[first_window],
        starts[first_window],
        np.diff(first_window, append=len(starts)),
        anchors[first_window],
    )


def _emit_anchors(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    words = Words.of(batch["text"])
    hashes = words.hashes()
    text_idx, starts, window_counts, anchors = _split_into_passages(
        words, hashes, width
    )
    # The first and last windows cover the whole passage, so hashing those two is enough.
    window_hashes = rolling_hashes(hashes, width)
    passage_hashes = (
        mix_hash64(window_hashes[starts]) + window_hashes[starts + window_counts - 1]
    )
    yield pa.record_batch(
        {
            "doc_id": batch["document"].field("doc_id").take(text_idx),
            "anchor": anchors.view(np.int64),
            "hash": passage_hashes.view(np.int64) ^ window_counts,
        }
    )


def _emit_occurrences(
    batch: pa.RecordBatch, width: int, crowded: Broadcast
) -> Iterator[pa.RecordBatch]:
    words = Words.of(batch["text"])
    hashes = words.hashes()
    text_idx, starts, window_counts, anchors = _split_into_passages(
        words, hashes, width
    )
    digests = words.digests(starts, window_counts + width - 1)

    should_split = np.zeros(len(starts), bool)
    distinct_idx = np.unique(digests.dictionary_encode().indices, return_index=True)[1]
    should_split[distinct_idx] = might_contain(crowded, anchors[distinct_idx])
    _, window_starts = expand_ranges(starts, window_counts * should_split)
    windows = struct_array(
        anchor=rolling_hashes(hashes, width)[window_starts].view(np.int64),
        content=(
            words.digests(window_starts, width) if len(window_starts) else digests[:0]
        ),
    )
    yield pa.record_batch(
        {
            "document": batch["document"].take(text_idx),
            "anchor": anchors.view(np.int64),
            "content": digests,
            "start": (starts - words.bounds[text_idx]).astype(np.int32),
            "length": (window_counts + width - 1).astype(np.int32),
            "windows": pa.ListArray.from_arrays(
                lengths_to_offsets(window_counts * should_split),
                windows,
                mask=pa.array(~should_split),
            ),
        }
    )


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _to_byte_ranges(
    words: Words, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Convert word ranges to byte ranges in `words.data`, including trailing whitespace."""
    byte_starts = np.append(words.starts, len(words.data))
    first_word = words.bounds[text_idx]
    byte_ends = np.minimum(byte_starts[first_word + end], words.offsets[text_idx + 1])
    return zip(
        byte_starts[first_word + start].tolist(), byte_ends.tolist(), strict=True
    )


def _fetch_passages(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = Words.of(batch["text"])
    fetch_requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    text_idx = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
    start = fetch_requests["start"].to_numpy()
    byte_ranges = _to_byte_ranges(
        words, text_idx, start, start + fetch_requests["length"].to_numpy()
    )
    passages = pa.array(
        [words.data[low:high] for low, high in byte_ranges], pa.binary()
    )
    yield fetch_requests.drop_columns(["start", "length"]).append_column(
        "text", passages
    )


def _search_shard(shard: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Search each passage once for its first document, and once for all later documents, if any.

    The long matches within a passage all overlap or are adjacent, so they are merged into one range.
    """
    words, size = Words.of(shard["text"]), len(shard)
    symbols = words.codes()
    doc_ids = np.concatenate(
        [shard["first_doc"].to_numpy(), shard["last_doc"].to_numpy()]
    )
    distinct_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
    index = FMIndex(symbols, words.bounds, doc_ranks[:size], len(distinct_ids))

    queries = np.concatenate(
        [np.arange(size), size + np.flatnonzero(doc_ranks[size:] > doc_ranks[:size])]
    )
    passage_idx = queries % size
    lengths = words.counts()[passage_idx]
    query_symbols = symbols[expand_ranges(words.bounds[passage_idx], lengths)[1]]
    query_idx, start, end = index.long_matches(
        query_symbols, lengths_to_offsets(lengths), doc_ranks[queries], min_words
    )

    query_idx, first_match, match_count = np.unique(
        query_idx, return_index=True, return_counts=True
    )
    return (
        shard.select(["anchor", "content", "first_doc"])
        .take(passage_idx[query_idx])
        .append_column("in_later_docs", pa.array(query_idx >= size))
        .append_column("match_start", pa.array(start[first_match]))
        .append_column("match_end", pa.array(end[first_match + match_count - 1]))
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    span_counts = spans.value_lengths().to_numpy()
    start, end = (field.to_numpy() for field in spans.flatten().flatten())
    byte_ranges = _to_byte_ranges(
        words, np.repeat(np.arange(len(texts)), span_counts), start, end
    )
    results = texts.cast(pa.binary()).to_pylist()
    for text_idx in np.flatnonzero(span_counts):
        segments, position = [], words.offsets[text_idx]
        for _ in range(span_counts[text_idx]):
            low, high = next(byte_ranges)
            segments.append(words.data[position:low])
            position = high
        head = b"".join(segments)
        tail = words.data[position : words.offsets[text_idx + 1]]
        results[text_idx] = head + tail if tail else head.rstrip(WHITESPACE)
    cleaned_texts = pa.array(results, pa.binary()).view(pa.string())
    return struct_array(text=cleaned_texts, n_words=words.counts())
