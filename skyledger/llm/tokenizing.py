"""Tokenize text inside Spark tasks, with output identical to `tokenizers` and `sentencepiece`.

Those libraries are slow on whole texts, so texts are split into chunks between bytes that are never
adjacent in any token, and each distinct chunk is encoded only once per batch. For a plain
byte-level BPE, ordinary chunks take a fast path through `tiktoken` with the same merges. Anything
the two might encode differently, such as added tokens and recent Unicode characters, falls back to
`tokenizers`.
"""

import json
import os
import re
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    split_chunks,
    concat_text_bytes,
)

# Larger than the default batch size, because bigger batches have a higher share of duplicate chunks.
TOKENIZE_BATCH_BYTES = 12 << 20

# The pre-tokenization pattern of byte-level BPE tokenizers. Their whitespace rule needs a slow
# lookahead, but is equivalent to `\s` for runs of one or two characters. NUL is never matched, so
# it can delimit chunks without producing a token.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = (
    "|".join(CONTRACTIONS) + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\s"
)

# Chunks for which `_SPLIT_PATTERN` is exact. Length is capped because merging takes quadratic time.
_ORDINARY_TEXT_PATTERN = r"^(?:[ \t\n\r]{0,2}[!-~\x{A1}-\x{7FF}]){1,64}$"

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 0x100)
)

# SentencePiece's space marker, and a test string that any of its normalization rules would change.
SPACE_MARK = "▁"
_NORMALIZATION_TEST_TEXT = "  Aﬁ\tＢe\u0301\x01\n "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


def with_leading_space(texts: pa.Array) -> pa.LargeStringArray:
    """Prepend a space to each non-empty text. Null and empty texts become empty strings."""
    data, offsets = concat_text_bytes(texts)
    is_non_empty = np.diff(offsets) > 0
    prefixed = np.insert(
        np.frombuffer(data, np.uint8), offsets[:-1][is_non_empty], ord(" ")
    )
    return to_binary_array(prefixed, offsets + lengths_to_offsets(is_non_empty)).view(
        pa.large_string()
    )


class Encoder:
    """An encoder for a `tokenizers` JSON file, loaded on the driver and broadcast to executors.

    Tasks can capture it in a closure and call `encode`. If `special_tokens` is false, special token
    strings in the input are encoded as ordinary text.
    """

    adds_space = False

    def __init__(self, spark: SparkSession, path: str, special_tokens: bool = True):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config["added_tokens"] = [
            token
            for token in config["added_tokens"]
            if special_tokens or not token["special"]
        ]
        tokenizer = Tokenizer.from_str(json.dumps(config))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._models = spark.sparkContext.broadcast(
            (tokenizer, _build_tiktoken_encoding(config))
        )

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return _expand_chunk_ids(*self._encode_chunks(texts))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `tokenize`, but append `end_id` to each text."""
        ids, bounds = self.tokenize(texts)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def token_bytes(self) -> pa.LargeBinaryArray:
        """Return the bytes of each token in a byte-level vocabulary, indexed by id."""
        tokenizer, _ = self._models.value
        tokens = map(tokenizer.id_to_token, range(self.vocabulary_size))
        byte_strings = (
            token.encode() if token in self._added else _token_to_bytes(token)
            for token in tokens
        )
        return pa.array(byte_strings, pa.large_binary())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text, excluding any end id."""
        packed_ids, chunk_indices, bounds = self._encode_chunks(texts)
        token_counts = pc.binary_length(packed_ids).to_numpy() // 4
        return np.diff(lengths_to_offsets(token_counts[chunk_indices])[bounds])

    def _encode_chunks(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return packed ids per distinct chunk, each chunk's index into them, and the text bounds."""
        tokenizer, fast_path = self._models.value
        if fast_path is None:
            return (
                _encode_individually(tokenizer, texts),
                np.arange(len(texts)),
                np.arange(len(texts) + 1),
            )
        *_, splittable_pairs = fast_path
        chunks, bounds = split_chunks(texts, splittable_pairs)
        return (
            self._encode_distinct(chunks.dictionary),
            chunks.indices.to_numpy(),
            bounds,
        )

    def _encode_distinct(self, chunks: pa.Array) -> pa.LargeBinaryArray:
        tokenizer, (encoding, token_lengths, _) = self._models.value
        is_ordinary = pc.match_substring_regex(chunks, _ORDINARY_TEXT_PATTERN)
        if self._added:
            has_added_token = pc.match_substring_regex(
                chunks, "|".join(map(re.escape, self._added))
            )
            is_ordinary = pc.and_not(is_ordinary, has_added_token)
        is_ordinary = is_ordinary.to_numpy(zero_copy_only=False)

        data, offsets = concat_text_bytes(chunks.filter(is_ordinary))
        data = np.insert(np.frombuffer(data, np.uint8), offsets[1:], 0).tobytes()
        ids = encoding.encode_to_numpy(data.decode(), disallowed_special=()).astype(
            "<u4"
        )
        bounds = np.searchsorted(np.cumsum(token_lengths[ids]), offsets, "right")
        encoded = [
            to_binary_array(ids, 4 * bounds),
            _encode_individually(tokenizer, chunks.filter(~is_ordinary)),
        ]
        indices = (
            np.where(
                is_ordinary,
                np.cumsum(is_ordinary),
                is_ordinary.sum() + np.cumsum(~is_ordinary),
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)


class PieceEncoder:
    """An encoder for a SentencePiece model file, loaded on the driver and broadcast to executors.

    Tasks can capture it in a closure.
    """

    def __init__(self, spark: SparkSession, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.vocabulary_size = model.get_piece_size()
        self.adds_space = model.normalize("a").startswith(SPACE_MARK)
        pieces = [
            _piece_to_bytes(model, piece_id) for piece_id in range(self.vocabulary_size)
        ]
        is_plain = model.normalize(
            _NORMALIZATION_TEST_TEXT
        ) == f" {_NORMALIZATION_TEST_TEXT}".replace(" ", SPACE_MARK)
        splittable_pairs = None
        if is_plain and [piece for piece in pieces if b"\n" in piece] == [b"\n"]:
            marked_pieces = [
                piece.replace(b" ", SPACE_MARK.encode()) for piece in pieces
            ]
            splittable_pairs = _find_splittable_byte_pairs([*pieces, *marked_pieces])
        piece_bytes = pa.array(pieces, pa.large_binary())
        self._models = spark.sparkContext.broadcast(
            (model, piece_bytes, splittable_pairs)
        )

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        model, _, splittable_pairs = self._models.value
        if splittable_pairs is None:
            encoded = _pack_token_ids(
                model.encode(texts.fill_null("").tolist(), num_threads=1)
            )
            return _expand_chunk_ids(
                encoded, np.arange(len(texts)), np.arange(len(texts) + 1)
            )
        chunks, bounds = split_chunks(with_leading_space(texts), splittable_pairs)
        # A newline never merges, so it stops the model's dummy prefix space from joining the chunk.
        prefixed_chunks = [f"\n{chunk}" for chunk in chunks.dictionary.tolist()]
        encoded = _pack_token_ids(
            model.encode(prefixed_chunks, num_threads=1), skip=len(model.encode("\n"))
        )
        return _expand_chunk_ids(encoded, chunks.indices.to_numpy(), bounds)

    def token_bytes(self) -> pa.LargeBinaryArray:
        """Return the bytes of each token, indexed by id. Unknown and control pieces are empty."""
        return self._models.value[1]


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    text = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(text[3:5])
    is_reserved = model.is_control(piece_id) or model.is_unknown(piece_id)
    return b"" if is_reserved else text.replace(SPACE_MARK, " ").encode()


def _pack_token_ids(encodings: list[list[int]], skip: int = 0) -> pa.LargeBinaryArray:
    id_lists = pc.list_slice(pa.array(encodings, pa.large_list(pa.uint32())), skip)
    return to_binary_array(id_lists.values.to_numpy(), 4 * id_lists.offsets.to_numpy())


def _expand_chunk_ids(
    packed_ids: pa.Array, chunk_indices: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the packed ids of distinct chunks into a flat id array and per-text offsets."""
    data, offsets = concat_text_bytes(packed_ids.take(chunk_indices))
    return np.frombuffer(data, "<u4"), offsets[bounds] // 4


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")


def _encode_individually(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeBinaryArray:
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.tolist()
    )
    return pa.array(
        [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings],
        pa.large_binary(),
    )


def _build_tiktoken_encoding(
    config: dict,
) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray] | None:
    """Return the `tiktoken` encoding, the byte length of each token and the splittable byte pairs.

    Returns `None` unless the tokenizer is a plain byte-level BPE with ids in merge order. The result
    is a plain tuple so that executors without this package can deserialize it from a broadcast.
    """
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not _has_any_option([model], unsupported_options)
        and not _has_any_option(
            config["added_tokens"], ("single_word", "lstrip", "rstrip")
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
    )
    if not is_plain:
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if [model["vocab"].get(token) for token in merged_tokens] != list(
        range(256, 256 + len(merged_tokens))
    ):
        return None

    tokens = sorted(model["vocab"], key=model["vocab"].get)[: 256 + len(merged_tokens)]
    ranks = {_token_to_bytes(token): rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "byte_level", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    unsplittable_strings = [
        *CONTRACTIONS,
        *[token["content"] for token in config["added_tokens"]],
    ]
    splittable_pairs = _find_splittable_byte_pairs(
        [*ranks, *map(str.encode, unsplittable_strings)]
    )
    return encoding, np.array([len(token) for token in tokens]), splittable_pairs


def _find_splittable_byte_pairs(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that text can safely be split between.

    A pair is splittable if it occurs in no token. Splits are never allowed inside a UTF-8 character,
    or before an apostrophe, which would then be read as a contraction at the start of a chunk.
    """
    is_splittable = np.ones((256, 256), bool)
    for pair in {pair for token in tokens for pair in pairwise(token)}:
        is_splittable[pair] = False
    is_splittable[:, [ord("'"), *range(0x80, 0xC0)]] = False
    return is_splittable


def _has_any_option(entries: Iterable[dict], options: Iterable[str]) -> bool:
    return any(entry.get(option) for entry in entries for option in options)
