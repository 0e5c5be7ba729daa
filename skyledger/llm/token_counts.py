"""Count the tokens a unigram tokenizer would produce without materializing them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position, longest first. The
Viterbi recurrence tracks only the best score and its token count, so it needs no lattice and no
backtracking. It follows the unigram tokenizer rules (Kudo, "Subword regularization", 2018):

* A later candidate wins only with a strictly higher score, so ties go to the longest last piece.
* An out-of-vocabulary character scores 10 below the lowest-scoring piece. With byte fallback it
  counts as one token per UTF-8 byte; without it, a run of such characters is a single token.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import struct_array, make_text_udf
from skyledger.llm.documents import prevent_pushdown, with_struct_fields
from skyledger.llm.tokenizing import TOKENIZE_BATCH_BYTES, valid_utf8_text
from skyledger.llm.words import split_chunks, concat_text_bytes

UNKNOWN_PENALTY = 10
SPACE_MARK = "▁"


@dataclass(frozen=True)
class UnigramVocabulary:
    """Unigram scores keyed by piece (using plain spaces), plus the text normalizer to apply."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = str

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-reserved pieces, scores and normalizer from a SentencePiece model file.

        Scores are treated as unigram scores regardless of the model type. For a BPE model, counts
        therefore match a unigram tokenizer over the same vocabulary, not the BPE merges.
        """
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        return cls(
            {
                model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(
                    piece_id
                )
                for piece_id in piece_ids
                if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
            },
            byte_fallback=any(map(model.is_byte, piece_ids)),
            normalize=lambda text: model.normalize(text).replace(SPACE_MARK, " "),
        )


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add `n_tokens` and the `score` of the best segmentation to every row, without a shuffle.

    Both are 0 for null or empty text. The result depends only on the text, so duplicates get the
    same count. Scores are summed in double precision.
    """
    spans_words = any(" " in piece.lstrip(" ") for piece in vocabulary.scores)
    count_batch = partial(
        _count_batch_tokens, vocabulary=vocabulary, spans_words=spans_words
    )
    count_udf = make_text_udf(
        count_batch, "n_tokens long, score double", TOKENIZE_BATCH_BYTES
    )
    return with_struct_fields(documents, prevent_pushdown(count_udf(valid_utf8_text())))


def _count_batch_tokens(
    texts: pa.Array, vocabulary: UnigramVocabulary, spans_words: bool
) -> pa.StructArray:
    """Return the token count and score of each text in a batch.

    Unless a piece spans words, every segmentation splits at the chunk boundaries, so each distinct
    chunk only needs to be scored once.
    """
    normalized = [
        vocabulary.normalize(text) if text else "" for text in texts.to_pylist()
    ]
    normalized = pa.array(normalized, pa.large_string())
    if spans_words:
        chunks = normalized.dictionary_encode()
        bounds = np.arange(len(texts) + 1)
    else:
        split_before_space = np.tile(np.arange(256) == ord(" "), (256, 1))
        chunks, bounds = split_chunks(normalized, split_before_space)
    automaton = _build_automaton(
        vocabulary, set(concat_text_bytes(chunks.dictionary)[0].decode())
    )
    distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    paths = np.fromiter(
        (_find_best_path(automaton, chunk) for chunk in distinct_chunks), (float, 2)
    )

    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    chunk_indices = chunks.indices.to_numpy()
    score, n_tokens = (
        np.bincount(text_indices, values[chunk_indices], len(texts))
        for values in paths.T
    )
    return struct_array(
        n_tokens=n_tokens.astype(np.int64), score=score.astype(np.float64)
    )


def _build_automaton(
    vocabulary: UnigramVocabulary, characters: set[str]
) -> ahocorasick.Automaton:
    """Build an automaton whose match values are (length, score, token count).

    A token count of 0 marks an unknown character, which is merged with adjacent unknown characters.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score, 1))
    unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
    for character in characters.difference(vocabulary.scores):
        n_tokens = len(character.encode()) if vocabulary.byte_fallback else 0
        automaton.add_word(character, (1, unknown_score, n_tokens))
    automaton.make_automaton()
    return automaton


def _find_best_path(automaton: ahocorasick.Automaton, text: str) -> tuple[float, int]:
    """Return the score and token count of the best segmentation.

    In each list, index `i` covers the prefix ending at character `i` (inclusive), and index -1
    covers the empty prefix.
    """
    best_scores = [-math.inf] * len(text) + [0.0]
    token_counts = [0] * len(best_scores)
    last_match_counts = [1] * len(best_scores)
    for end, (length, score, n_tokens) in automaton.iter(text):
        score += best_scores[end - length]
        if score > best_scores[end]:
            best_scores[end] = score
            token_counts[end] = token_counts[end - length] + (
                n_tokens or min(last_match_counts[end - 1], 1)
            )
            last_match_counts[end] = n_tokens
    return best_scores[len(text) - 1], token_counts[len(text) - 1]
