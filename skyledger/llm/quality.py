"""Document quality filtering: two heuristic rules, then an isolation forest on text statistics.

The forest is trained on the statistics of good documents, so it also rejects kinds of low-quality
text that were never labelled. Scoring is a single pass over the texts with no shuffle.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    floor,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from skyledger.llm.batches import map_text_batches, struct_array, make_text_udf
from skyledger.llm.documents import prevent_pushdown, with_struct_fields
from skyledger.llm.html_text import parse_html
from skyledger.llm.isolation_forest import IsolationForest
from skyledger.llm.sketches import build_bloom_filter, might_contain, sample_by_hash
from skyledger.llm.words import (
    WHITESPACE,
    Words,
    byte_membership_mask,
    mix_hash64,
    concat_text_bytes,
    rolling_hashes,
)
from skyledger.plans.joins import skew_safe_join
from skyledger.plans.staging import discard, stage_and_measure

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SAMPLE_ROWS = 20_000
SCORE_BINS = 1000

# The ASCII characters that each character statistic counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
# Counts of words that are in a repeated window, equal the most frequent word, equal the next word,
# and end in punctuation, respectively.
WORD_COUNT_COLUMNS = (
    "n_repeat_words",
    "n_top_word",
    "n_doubled_words",
    "n_marked_words",
)
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    *WORD_COUNT_COLUMNS,
)
_STATISTICS_SCHEMA = ", ".join(
    [*[f"{name} long" for name in COUNT_COLUMNS], "base_failed boolean"]
)


@dataclass(frozen=True)
class QualityModel:
    """An optional isolation forest and the anomaly score at or above which a text is rejected."""

    forest: IsolationForest | None
    threshold: float


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    num_trees: int = 100,
    rows_per_tree: int = 256,
    good_weight: float = 3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on `labels`, a table of `doc_id` and `quality` (1 for good, 0 for bad).

    The forest is trained on at most `sample_rows` good documents, sampled by hash. The threshold
    minimizes the weighted error over all labelled documents that pass the heuristic rules, where
    rejecting a good document costs `good_weight` times as much as keeping a bad one.

    Null ids and labels are ignored, and a document with conflicting labels counts as bad. With
    fewer than two good documents or no bad ones, the model rejects nothing.
    """
    doc_labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(col("quality").cast("boolean")).alias("is_good"))
    )
    label_bloom = build_bloom_filter(
        doc_labels.select(xxhash64("doc_id").alias("id_hash")), "id_hash"
    )

    def compute_batch_stats(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.filter(
            might_contain(label_bloom, batch["id_hash"].to_numpy().view(np.uint64))
        )
        statistics = struct_array(**_compute_statistics(batch["text"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    # Compute statistics map-side, before the join with the labels, so the texts are not shuffled.
    doc_id = col("doc_id").cast("long")
    texts = documents.select(doc_id, xxhash64(doc_id), "text").toDF(
        "doc_id", "id_hash", "text"
    )
    doc_stats = map_text_batches(
        texts,
        compute_batch_stats,
        f"doc_id long, statistics struct<{_STATISTICS_SCHEMA}>",
    )
    passing_stats = doc_stats.where("NOT statistics.base_failed")
    labelled_stats, metrics = stage_and_measure(
        skew_safe_join(passing_stats, doc_labels, "doc_id", "inner"),
        good=count_if("is_good"),
    )
    sample_hash = xxhash64("doc_id", lit(seed))
    sample = (
        sample_by_hash(
            labelled_stats.where("is_good"), sample_hash, metrics["good"], sample_rows
        )
        .orderBy(sample_hash, "statistics")
        .limit(sample_rows)
        .select("statistics.*")
        .toArrow()
    )
    model = QualityModel(None, math.inf)
    if len(sample) > 1:
        forest = IsolationForest(
            _build_features(sample), num_trees, rows_per_tree, seed
        )
        model = QualityModel(
            forest, _select_threshold(labelled_stats, forest, good_weight)
        )
    discard(labelled_stats)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add the text statistics (`COUNT_COLUMNS`), `base_failed`, `anomaly_score` and `kept`.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_dup_lines`
    counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts the words in
    8-word windows that occur more than once in the text. A text fails the heuristic rules if it has
    fewer than 20 words (including null and empty texts) or over 30% repeated words. It is kept if
    it passes the rules and scores below the threshold. The result depends only on the text, so
    duplicates get the same result.
    """
    return with_struct_fields(documents, prevent_pushdown(_predict_quality(model)))


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, without adding columns."""
    return documents.where(_predict_quality(model)["kept"])


def is_junk_page(html: Column) -> Column:
    """Flag pages whose visible text fails the heuristic rules or has over one symbol per ten words.

    Needs no training data, so it can be used to label the URLs of a crawl. Null input returns null.
    """

    def classify_pages(pages: pa.Array) -> pa.Array:
        texts = pa.array(
            [parse_html(page or "").text for page in pages.to_pylist()], pa.string()
        )
        counts = _compute_statistics(texts)
        return pa.array(
            counts["base_failed"] | (10 * counts["n_symbols"] > counts["n_words"])
        )

    return when(
        html.isNotNull(),
        make_text_udf(classify_pages, "boolean")(make_valid_utf8(html)),
    )


def _predict_quality(model: QualityModel) -> Column:
    def predict(texts: pa.Array) -> pa.StructArray:
        statistics = _compute_statistics(texts)
        features = _build_features(statistics)
        scores = model.forest.scores(features) if model.forest else np.zeros(len(texts))
        is_kept = ~statistics["base_failed"] & (scores < model.threshold)
        return struct_array(**statistics, anomaly_score=scores, kept=is_kept)

    return make_text_udf(
        predict, f"{_STATISTICS_SCHEMA}, anomaly_score double, kept boolean"
    )("text")


def _select_threshold(
    labelled_stats: DataFrame, forest: IsolationForest, good_weight: float
) -> float:
    """Return the lowest-cost threshold from a histogram of scores, taking the median on ties."""

    @arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(_build_features(pa.RecordBatch.from_struct_array(statistics)))
        )

    score_bin = floor(score("statistics") * SCORE_BINS).alias("step")
    bad_counts, good_counts = histogram = np.zeros((2, SCORE_BINS + 2))
    for row in (
        labelled_stats.select("is_good", score_bin)
        .groupBy("is_good", "step")
        .count()
        .collect()
    ):
        histogram[int(row["is_good"]), row["step"] + 1] = row["count"]
    costs = np.cumsum(bad_counts) + good_weight * (
        good_counts.sum() - np.cumsum(good_counts)
    )
    if costs.min() == bad_counts.sum():
        return math.inf
    best_bins = np.flatnonzero(costs == costs.min())
    return float(best_bins[len(best_bins) // 2] / SCORE_BINS)


def _build_features(
    statistics: dict[str, np.ndarray] | pa.Table | pa.RecordBatch,
) -> np.ndarray:
    """Convert the counts to ratios, smoothing the denominators to reduce noise in short texts."""
    counts = {name: np.asarray(statistics[name], np.float64) for name in COUNT_COLUMNS}
    word_total = counts["n_words"] + MIN_WORDS
    char_total = counts["word_chars"] + 5 * MIN_WORDS
    return np.column_stack(
        [
            char_total / word_total,
            *[counts[name] / char_total for name in CHARACTER_CLASSES],
            counts["n_dup_lines"] / (counts["n_lines"] + 2),
            *[counts[name] / word_total for name in WORD_COUNT_COLUMNS],
        ]
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    codes, n_words = words.codes(), words.counts()

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return _count_per_segment(
            byte_membership_mask(words.data, byte_set), words.offsets
        )

    continuation_bytes = bytes(range(0x80, 0xC0))
    n_lines, n_dup_lines = _count_lines(words)
    n_repeat_words = _count_per_segment(_in_repeated_window(words, codes), words.bounds)
    is_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    return {
        "n_words": n_words,
        "word_chars": np.diff(words.offsets)
        - count_bytes(WHITESPACE + continuation_bytes),
        **{
            name: count_bytes(chars.encode())
            for name, chars in CHARACTER_CLASSES.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "n_top_word": _count_top_word(words, codes),
        "n_doubled_words": _count_doubled_words(words, codes),
        "n_marked_words": _count_per_segment(_ends_in_punctuation(words), words.bounds),
        "base_failed": (n_words < MIN_WORDS) | is_repetitive,
    }


def _count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _count_lines(words: Words) -> np.ndarray:
    counts = np.zeros((2, len(words.offsets) - 1), np.int64)
    for text_idx in range(counts.shape[1]):
        content = words.data[words.offsets[text_idx] : words.offsets[text_idx + 1]]
        lines = [line for line in content.split(b"\n") if line.strip(WHITESPACE)]
        counts[:, text_idx] = len(lines), len(lines) - len(set(lines))
    return counts


def _in_repeated_window(words: Words, codes: np.ndarray) -> np.ndarray:
    """Flag words in repeated windows, finding candidates by hash and verifying them exactly."""
    text_idx, starts = words.windows(REPEAT_WINDOW)
    hashes = rolling_hashes(mix_hash64(codes.astype(np.uint64)), REPEAT_WINDOW)
    is_candidate = _is_repeated(hashes[starts] + text_idx.view(np.uint64))
    word_idx = starts[is_candidate, None] + np.arange(REPEAT_WINDOW)
    window_keys = np.column_stack([text_idx[is_candidate], codes[word_idx]]).astype(
        np.int32
    )
    mask = np.zeros(len(codes), bool)
    mask[
        word_idx[_is_repeated(window_keys.view(f"V{4 * window_keys.shape[1]}").ravel())]
    ] = True
    return mask


def _is_repeated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _count_top_word(words: Words, codes: np.ndarray) -> np.ndarray:
    pairs, counts = np.unique(words.windows(1)[0] << 32 | codes, return_counts=True)
    max_counts = np.zeros(len(words.bounds) - 1, np.int64)
    np.maximum.at(max_counts, pairs >> 32, counts)
    return max_counts


def _count_doubled_words(words: Words, codes: np.ndarray) -> np.ndarray:
    text_idx, starts = words.windows(2)
    return np.bincount(
        text_idx[codes[starts] == codes[starts + 1]], minlength=len(words.bounds) - 1
    )


def _ends_in_punctuation(words: Words) -> np.ndarray:
    data, offsets = concat_text_bytes(words.values)
    return byte_membership_mask(data, string.punctuation.encode())[offsets[1:] - 1]
