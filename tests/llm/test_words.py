"""Tests comparing the vectorized text helpers with regex and tokenizer reference results."""

import pickle
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.batches import slice_by_bytes
from skyledger.llm.tokenizing import Encoder, resolve_tokenizer_path
from skyledger.llm.words import Words, rolling_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, lower_ascii, split_words

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x0b\x1c\x85\xa0\u2003aZ9é×ñЖ日🙂.'",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=1)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@deterministic_settings
@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:], lower=True)
    actual = [
        words.values[start:end].to_pylist() for start, end in pairwise(words.bounds)
    ]
    assert actual == [
        [word.encode() for word in split_words(lower_ascii(text))] for text in texts
    ]


def test_word_hashes_are_consistent_and_collision_free(rng):
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len, char, suffix_len in product(range(20), "ab\x00é", range(20))
    ]
    hash_word_pairs = set()
    for _ in range(3):
        rng.shuffle(words)
        hashes = Words.of(pa.array([" ".join(words), None])).hashes().tolist()
        hash_word_pairs.update(zip(hashes, words, strict=True))
    assert len(hash_word_pairs) == len(dict(hash_word_pairs)) == len(set(words))
    assert len(Words.of(pa.array([None, " "], pa.string())).hashes()) == 0


def test_rolling_hashes_are_consistent_and_collision_free(rng):
    words = rng.choices("ab", k=500)
    hashes = rolling_hashes(Words.of(pa.array([" ".join(words)])).hashes(), 6).tolist()
    windows = [tuple(words[start : start + 6]) for start in range(495)]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )
    assert len(rolling_hashes(np.ones(3, np.uint64), 6)) == 0


def test_slice_by_bytes_does_not_split_texts():
    texts = pa.array(["abc", None, "de", "f" * 20, "g", ""])
    assert slice_by_bytes(texts, 4) == [slice(0, 3), slice(3, 4), slice(4, 6)]


@deterministic_settings
@given(TEXTS)
def test_token_ids_match_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == [[*ids_of(text), 1] for text in texts]


@deterministic_settings
@given(TEXTS)
def test_token_counts_match_tokenizer(encoder, ids_of, texts):
    counts = encoder.count(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(ids_of(text)) for text in texts]


def test_splitting_preserves_contractions_whitespace_and_added_tokens(encoder, ids_of):
    fragments = [*" \n\x00\xa0'.qz7é", "s", "ll", "<|endoftext|>"]
    texts = ["".join(combination) for combination in product(fragments, repeat=4)]
    texts += [
        "".join(pair) * 2 for pair in product(map(chr, range(0x20, 0x7F)), repeat=2)
    ]
    assert encode_texts(encoder, texts) == [[*ids_of(text), 1] for text in texts]


def test_all_fast_path_characters_match_tokenizer(encoder, ids_of):
    texts = [
        "x a{0}b {0}{0} 1{0}2 .{0}. \n{0} z".format(chr(code_point))
        for code_point in range(0x810)
    ]
    assert encode_texts(encoder, texts) == [[*ids_of(text), 1] for text in texts]


def test_executors_can_load_vocabulary_without_skyledger(encoder):
    assert b"skyledger" not in pickle.dumps(encoder._models.value)


def test_other_tokenizer_types_receive_unsplit_texts(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    assert encode_texts(Encoder(spark, path), EDGE_CASE_TEXTS) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in EDGE_CASE_TEXTS
    ]


def test_tokenizer_dir_env_var_is_required(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("vocabulary.json")
