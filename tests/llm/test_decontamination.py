"""Test the prefix-filtered join against a brute-force check of every probe at every position."""

import re
from collections import Counter

import pytest

from skyledger.llm import jobs
from skyledger.llm.decontamination import drop_contaminated, measure_contamination
from skyledger.llm.sql import CONTAMINATION_SQL
from skyledger.sources.literals import literal_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_row_values,
    make_documents,
    lower_ascii,
    random_words,
    run_sql,
    with_edge_case_rows,
)
from tests.support.tables import assert_same_rows, collect_rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def word_ngrams(words, size):
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def contains(stretch, probe, min_containment):
    if min_containment is None:
        return stretch == probe
    probe_shingles = set(word_ngrams(probe, 5))
    return len(
        probe_shingles.intersection(word_ngrams(stretch, 5))
    ) >= min_containment * len(probe_shingles)


def decontaminate_brute_force(rows, items, window, min_containment):
    probes = [
        (item_id, ngram)
        for item_id, text in items
        for ngram in word_ngrams(split_words(text), window)
    ]
    for doc_id, text in rows:
        words, hit_positions, item_ids = split_words(text), set(), set()
        ngrams_by_size = {
            size: word_ngrams(words, size)
            for size in {len(probe) for _, probe in probes}
        }
        shingles = set(word_ngrams(words, 5))
        for item_id, probe in probes:
            if len(probe) >= 5 and shingles.isdisjoint(word_ngrams(probe, 5)):
                continue
            for start, ngram in enumerate(ngrams_by_size[len(probe)]):
                if contains(ngram, probe, min_containment):
                    hit_positions.update(range(start, start + len(ngram)))
                    item_ids.add(item_id)
        sorted_ids = tuple(sorted(map(str, item_ids - {None})))
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_benchmark(spark, items):
    return literal_table(spark, items, "item_id long, text string")


@pytest.fixture
def items(rng):
    texts = [
        " ".join(random_words(rng, size))
        for size in (40, 30, 25, 14, 13, 12, 6, 5, 4, 2, 20)
    ]
    texts += ["Zebra", "a b c " * 6, texts[0][30:], "?!", "", None]
    return [
        *enumerate(texts),
        (1, texts[1]),
        (2, "a second text"),
        (None, "an item without id"),
    ]


@pytest.fixture
def rows(rng, items):
    texts = []
    for _, item_text in items * 3:
        words = (item_text or "").split()[rng.choice([0, 0, 1, 5]) :]
        if words and rng.random() < 0.4:
            words[rng.choice([0, -1, len(words) // 2])] = "changed"
        prefix, suffix = (random_words(rng, rng.choice([0, 3, 150])) for _ in range(2))
        texts.append(
            rng.choice([" ", ", ", "_\n"]).join(prefix + words + suffix).title()
        )
    return with_edge_case_rows(
        [*texts, "b c a " * 4 + "x", "zebra " + "w " * 19, "zebra " + "w " * 20]
    )


@pytest.mark.parametrize("window, share", [(13, None), (13, 0.8), (1000, 0.6)])
def test_hits_match_brute_force(spark, rows, items, window, share):
    result = measure_contamination(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        window,
        min_containment=share,
    )
    assert_extra_columns_preserved(result)
    assert count_row_values(result, *RESULT_COLUMNS) == Counter(
        decontaminate_brute_force(rows, items, window, share)
    )


def test_only_contaminated_rows_are_dropped(spark, rows, items):
    documents_df = make_documents(spark, rows)
    clean_df = drop_contaminated(documents_df, make_benchmark(spark, items))
    flags = [
        metrics[-1] for metrics in decontaminate_brute_force(rows, items, 13, None)
    ]
    assert clean_df.schema == documents_df.schema
    assert count_row_values(clean_df, "doc_id", "text") == Counter(
        r for r, flagged in zip(rows, flags) if not flagged
    )
    assert 0 < sum(flags) < len(rows)


def test_handles_empty_inputs(spark, items):
    assert measure_contamination(
        make_documents(spark, []), make_benchmark(spark, items)
    ).isEmpty()
    result = measure_contamination(
        make_documents(spark, [(1, "some words")]), make_benchmark(spark, [])
    )
    assert list(count_row_values(result, *RESULT_COLUMNS)) == [(1, 2, 0, (), False)]


def test_job_matches_reference_sql(spark, sample_dir):
    result = collect_rows(jobs.find_contamination(spark, sample_dir))
    assert_same_rows(result, run_sql(sample_dir, CONTAMINATION_SQL))
    assert any(row["contaminated"] for row in result)
