"""Test rule statistics against a pure-Python reference, and the isolation forest on held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from skyledger.llm import jobs
from skyledger.llm.documents import read_corpus_table
from skyledger.llm.isolation_forest import IsolationForest
from skyledger.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from skyledger.llm.sketches import sample_by_hash
from skyledger.sources.literals import literal_table
from tests.llm.corpus import (
    HASH_COLLISION_WORDS,
    assert_extra_columns_preserved,
    count_row_values,
    make_documents,
    random_sentences,
    with_edge_case_rows,
    split_words,
)
from tests.support.tables import read_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def test_statistics_match_reference(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        make_distinct_words(19),
        make_distinct_words(20),
        "la " * 9 + make_distinct_words(21),
        "la " * 9 + make_distinct_words(20),
    ]
    texts.append(
        " ".join(f"{word} {make_distinct_words(7)}" for word in HASH_COLLISION_WORDS)
    )
    rows = with_edge_case_rows([*texts, "a\n\n \na\na \na\r\n \n<b> & #1 | 5$ *%"])
    result = score_quality(make_documents(spark, rows), QualityModel(None, math.inf))
    assert_extra_columns_preserved(result)
    expected = [(doc_id, *compute_base_statistics(text)) for doc_id, text in rows]
    assert count_row_values(result, "doc_id", *BASE_COLUMNS, "kept") == Counter(
        (*row, not row[-1]) for row in expected
    )


def test_outliers_have_shorter_paths():
    inliers = np.random.default_rng(1).normal(size=(1000, 4))
    forest = IsolationForest(inliers, trees=50, rows_per_tree=128, seed=0)
    centre_score, edge_score, outlier_score = forest.scores(
        np.array([[0, 0, 0, 0], [3, 0, 0, 0], [30, 0, 0, 0]])
    )
    assert centre_score < 0.45 < edge_score < outlier_score
    assert np.isfinite(IsolationForest(np.ones((5, 4)), 3, 8, 0).scores(inliers)).all()


def test_scores_match_recursive_tree_traversal():
    rng = np.random.default_rng(2)
    forest = IsolationForest(
        rng.normal(size=(200, 3)), trees=9, rows_per_tree=64, seed=0
    )

    def path_length(row, tree, node):
        if forest._feature[tree, node] < 0:
            return forest._rest[tree, node]
        value = row[forest._feature[tree, node]]
        low = forest._low[tree, node]
        high = forest._high[tree, node]
        child = 2 * node + (2 if value > forest._split[tree, node] else 1)
        return 1 + (high - low) / (max(high, value) - min(low, value)) * path_length(
            row, tree, child
        )

    rows = rng.normal(scale=3, size=(40, 3))
    avg_path_length = 2 * (math.log(63) + np.euler_gamma - 63 / 64)
    expected = [
        2
        ** -(sum(path_length(row, tree, 0) for tree in range(9)) / 9 / avg_path_length)
        for row in rows
    ]
    assert forest.scores(rows) == pytest.approx(expected)


@pytest.mark.parametrize("limit", [1, 300, 5000])
def test_sample_respects_limit_and_preserves_partitioning(spark, limit):
    df = spark.range(5000, numPartitions=4)
    sample_df = sample_by_hash(df, xxhash64("id"), 5000, limit)
    partition_sizes = count_row_values(
        sample_df.withColumn("task", spark_partition_id()), "task"
    )
    assert int(0.95 * limit) <= partition_sizes.total() <= limit
    assert max(partition_sizes.values(), default=0) <= 1 + limit / 3


def test_rejects_low_quality_patterns_absent_from_labels(spark, rng):
    good_texts = [random_sentences(rng, rng.randint(5, 30)) for _ in range(200)]
    labelled_bad_texts = [text.replace(" ", " | ") for text in good_texts[:20]]
    unlabelled_bad_texts = [
        text.upper().replace(" ", "!! ") for text in good_texts[20:40]
    ]
    documents_df = make_documents(
        spark, enumerate(good_texts + labelled_bad_texts + unlabelled_bad_texts)
    )
    labels = [(n, 1) for n in range(150)] + [(n, 0) for n in range(200, 220)]
    edge_case_labels = [(None, 0), (3, None), (4, 1), (200, 1), (9999, 0)]
    kept_df = drop_low_quality(
        documents_df,
        fit_quality_model(
            documents_df, make_labels_df(spark, labels + edge_case_labels)
        ),
    )
    assert kept_df.schema == documents_df.schema
    kept_ids = {doc_id for (doc_id,) in count_row_values(kept_df, "doc_id")}
    assert max(kept_ids) < 200 and len(kept_ids) >= 198


def test_held_out_accuracy(spark, sample_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(documents_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = score_quality(documents_df, model).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    counts = count_row_values(held_out_df.where("NOT base_failed"), "quality", "kept")
    assert counts[1, True] >= 0.98 * (counts[1, True] + counts[1, False])
    assert counts[0, False] >= 0.85 * (counts[0, True] + counts[0, False]) > 0


@pytest.mark.parametrize("verdicts", [[], [(0, 1), (1, 1), (2, 1)], [(0, 0)]])
def test_empty_or_single_class_labels_reject_nothing(spark, rng, verdicts):
    documents_df = make_documents(
        spark, [(n, random_sentences(rng, 5)) for n in range(4)]
    )
    assert (
        drop_low_quality(
            documents_df,
            fit_quality_model(documents_df, make_labels_df(spark, verdicts)),
        ).count()
        == 4
    )


def test_handles_empty_input(spark):
    documents_df = make_documents(spark, [])
    assert score_quality(
        documents_df, fit_quality_model(documents_df, make_labels_df(spark, [(1, 1)]))
    ).isEmpty()


def test_job_statistics_match_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    expected = Counter(
        (row["doc_id"], *compute_base_statistics(row["text"])) for row in rows
    )
    assert (
        count_row_values(jobs.rate_quality(spark, sample_dir), "doc_id", *BASE_COLUMNS)
        == expected
    )


def test_score_equal_to_threshold_is_rejected(spark, rng):
    documents_df = make_documents(spark, [(1, random_sentences(rng, 9))], 1)
    for threshold, is_kept in ((0.0, False), (math.nextafter(0.0, 1), True)):
        scored_df = score_quality(documents_df, QualityModel(None, threshold))
        assert count_row_values(scored_df, "anomaly_score", "kept") == {
            (0.0, is_kept): 1
        }
