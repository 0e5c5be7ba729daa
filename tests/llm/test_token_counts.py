"""Test token counts against the output length of a real unigram tokenizer."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from skyledger.llm import jobs
from skyledger.llm.token_counts import UnigramVocabulary, count_tokens
from skyledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_row_values,
    make_documents,
    with_edge_case_rows,
)
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def length_of():
    """Return a function that counts a whole text's tokens.

    It uses a `tokenizers` unigram model built from the SentencePiece vocabulary.
    """
    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(jobs.PIECE_MODEL))
    pieces = [
        (model.id_to_piece(n), model.get_score(n))
        for n in range(model.get_piece_size())
    ]
    unigram = Unigram(pieces, model.unk_id(), True)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


@pytest.mark.parametrize(
    "letters, byte_fallback", [("abc", False), ("abc", True), ("ab ", False)]
)
def test_counts_match_tokenizer_on_ties_and_unknown_characters(
    spark, rng, letters, byte_fallback
):
    pieces = ["".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(25)]
    # Scores proportional to piece length make nearly all segmentations tie.
    scores = {
        piece: -float(len(piece))
        for piece in [*pieces, "a", "b", " ", " a", "  ", "éa"]
    }
    byte_pieces = [(f"<0x{code:02X}>", 0.0) for code in range(256)]
    unigram = Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)
    rows = [
        (n, "".join(rng.choices("aaabbbcc  é日", k=rng.randrange(60))))
        for n in range(400)
    ]
    result = count_tokens(
        make_documents(spark, rows), UnigramVocabulary(scores, byte_fallback)
    )
    expected = Counter((doc_id, len(unigram.tokenize(text))) for doc_id, text in rows)
    assert count_row_values(result, "doc_id", "n_tokens") == expected


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces(spark):
    scores = {"a": -1.0, "b": -1.0, "cde": -3.0, "abcd": -4.0, "e": -1.0}
    result = count_tokens(
        make_documents(spark, [(1, "abcde")]), UnigramVocabulary(scores)
    )
    assert list(count_row_values(result, "n_tokens", "score")) == [(3, -5.0)]


def test_handles_edge_case_rows_and_empty_input(spark, length_of):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    rows = with_edge_case_rows(["a ▁ mark▁▁in text", " " * 40 + "x"])
    result = count_tokens(make_documents(spark, rows), vocabulary)
    assert_extra_columns_preserved(result)
    assert count_row_values(result, "doc_id", "n_tokens") == Counter(
        (n, length_of(text)) for n, text in rows
    )
    assert count_tokens(make_documents(spark, []), vocabulary).isEmpty()


def test_job_matches_tokenizer(spark, sample_dir, length_of):
    rows = read_rows(sample_dir, "documents")
    expected = Counter((row["doc_id"], length_of(row["text"])) for row in rows)
    assert (
        count_row_values(
            jobs.count_document_tokens(spark, sample_dir), "doc_id", "n_tokens"
        )
        == expected
    )
