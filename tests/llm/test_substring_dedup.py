"""Test substring deduplication and its FM-index against brute-force references."""

from collections import Counter

import numpy as np
import pytest

from skyledger.llm import jobs
from skyledger.llm.fm_index import FMIndex
from skyledger.llm.sql import REPEATED_PASSAGES_SQL
from skyledger.llm.substring_dedup import (
    build_search_parts,
    remove_repeated_substrings,
    find_shared_passages,
)
from skyledger.llm.words import lengths_to_offsets
from tests.llm.corpus import (
    HASH_COLLISION_WORDS,
    assert_extra_columns_preserved,
    count_row_values,
    make_documents,
    random_words,
    run_sql,
    with_edge_case_rows,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows


def brute_force_dedup(rows, width):
    def sliding_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in sliding_windows(split_words(text)) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(sliding_windows(words)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + width))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words


@pytest.mark.parametrize("alphabet", [1, 2, 5, 300])
def test_matching_statistics(rng, alphabet):
    sequences = [rng.choices(range(alphabet), k=rng.randint(0, 40)) for _ in range(30)]
    sequences.append(list(range(alphabet)))
    owners = [rng.randrange(8) for _ in sequences]
    queries = [*sequences, *[rng.choices(range(alphabet), k=25) for _ in range(10)]]
    limits = [rng.randint(0, 8) for _ in queries]

    def flatten(lists):
        return np.array(sum(lists, []), np.int64), lengths_to_offsets(
            [len(seq) for seq in lists]
        )

    def to_string(symbols):
        return "".join(chr(1 + symbol) for symbol in symbols)

    expected = []
    for query, limit in zip(map(to_string, queries), limits):
        earlier_text = "\0".join(
            to_string(seq) for seq, owner in zip(sequences, owners) if owner < limit
        )
        for start in range(len(query)):
            match_ends = [
                end
                for end in range(start, len(query) + 1)
                if query[start:end] in earlier_text
            ]
            expected.append(max(match_ends) - start)
    index = FMIndex(*flatten(sequences), np.array(owners), 8)
    assert (
        index.matching_statistics(*flatten(queries), np.array(limits)).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "width, crowd, per_shard", [(50, 256, 4096), (50, 4, 16), (3, 8, 500)]
)
def test_removal_matches_brute_force(spark, rng, width, crowd, per_shard):
    boilerplate, texts = random_words(rng, 70), []
    for _ in range(60):
        source_words = rng.choice([boilerplate, *texts[-5:]])
        start = rng.randrange(15)
        passage = source_words[start : start + rng.choice([49, 50, 51, 70, 200])]
        texts.append(
            random_words(rng, rng.randrange(40))
            + passage
            + random_words(rng, rng.randrange(40))
        )
    texts += [
        ["la"] * 400,
        ["la"] * 49,
        ["la"] * 300,
        ["tick", "tock"] * 90,
        ["tock", "tick"] * 25,
    ]
    rows = with_edge_case_rows(
        rng.choice([" ", "\n", " \t "]).join(words) for words in texts
    )

    result = remove_repeated_substrings(
        make_documents(spark, rows), width, crowd, per_shard
    )
    assert_extra_columns_preserved(result)
    actual = count_row_values(
        result, "doc_id", "n_words", "n_removed", "text"
    ).elements()
    assert Counter((*row[:3], tuple(split_words(row[3]))) for row in actual) == Counter(
        brute_force_dedup(rows, width)
    )


def test_preserves_whitespace_and_matches_windows_against_original_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ny  a b c d\n"),
        (3, "p\tb c d"),
        (4, "q r s q r s "),
        (5, "a\nb\nc"),
        (6, None),
    ]
    result = remove_repeated_substrings(make_documents(spark, rows), min_words=3)
    assert sorted(count_row_values(result, "doc_id", "text", "removed")) == [
        (1, "a b c", ()),
        (2, " x\ny  d\n", ((2, 5),)),
        (3, "p", ((1, 4),)),
        (4, "q r s q r s ", ()),
        (5, "", ((0, 3),)),
        (6, None, ()),
    ]


def test_shared_boilerplate_does_not_skew_anchors(spark, rng):
    boilerplate = random_words(rng, 45)
    rows = [
        (n, " ".join(random_words(rng, 30) + boilerplate + random_words(rng, 30)))
        for n in range(600)
    ]
    passages_df = build_search_parts(
        find_shared_passages(make_documents(spark, rows), 50, crowd=8), 50
    )
    anchor_counts = Counter(
        anchor for anchor, _ in count_row_values(passages_df, "anchor", "content")
    )
    assert max(anchor_counts.values()) <= 8


def test_hash_collisions_are_not_treated_as_duplicates(spark, rng):
    suffix = " ".join(random_words(rng, 49))
    rows = enumerate(
        f"{word} {suffix}" for word in [*HASH_COLLISION_WORDS, HASH_COLLISION_WORDS[1]]
    )
    documents_df = make_documents(spark, rows, partitions=1)
    for skew_threshold in (1, 100):
        removed = count_row_values(
            remove_repeated_substrings(documents_df, crowd=skew_threshold),
            "doc_id",
            "n_removed",
        )
        assert sorted(removed) == [(0, 0), (1, 0), (2, 50)]


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    result = collect_rows(jobs.remove_repeated_passages(spark, sample_dir))
    assert_same_rows(result, run_sql(sample_dir, REPEATED_PASSAGES_SQL))
    assert any(0 < row["n_removed"] < row["n_words"] for row in result)
