"""Vectorized word splitting and n-gram hashing for batches of texts.

All separators are ASCII, so these functions operate directly on UTF-8 bytes.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"

# An arbitrary odd number, the base of a polynomial hash modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """A flat array of the words in a batch of texts. Text `i` spans `bounds[i]:bounds[i + 1]`.

    `data` holds the concatenated texts. `offsets` and `starts` hold the byte offset in `data` of
    each text and each word, respectively.
    """

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    data: bytes
    offsets: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Split texts on `separators`, optionally lowercasing ASCII first. Nulls have no words."""
        data, offsets = concat_text_bytes(texts)
        if lower:
            data = data.lower()
        in_word = ~byte_membership_mask(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        values = to_binary_array(
            data.translate(None, separators), lengths_to_offsets(ends - starts)
        )
        return cls(values, np.searchsorted(starts, offsets), data, offsets, starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share a code if and only if they are equal."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks.

        Words of up to 16 bytes are hashed from their length and their first and last eight bytes,
        read as two integers. Only longer words are hashed individually. Collisions are easy to
        craft, so use these hashes for partitioning or prefiltering, never in place of the words.
        """
        word_bytes, offsets = concat_text_bytes(self.values)
        uint64_windows = np.ndarray(
            len(word_bytes) + 9, "<u8", bytes(8) + word_bytes + bytes(8), strides=[1]
        )
        lengths = np.diff(offsets).view(np.uint64)
        prefixes = uint64_windows[offsets[:-1] + 8] << 64 - 8 * np.minimum(lengths, 8)
        suffixes = uint64_windows[offsets[1:]] * (lengths > 8)
        hashes = mix_hash64(mix_hash64(prefixes + lengths * HASH_BASE) ^ suffixes)
        long_words = self.values.filter(lengths > 16).to_numpy(zero_copy_only=False)
        hashes[lengths > 16] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes

    def digests(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> pa.BinaryArray:
        """Return the SHA-256 of each whitespace-normalized n-gram, truncated to 128 bits."""
        word_bytes, offsets = concat_text_bytes(self.values)
        normalized = np.insert(
            np.frombuffer(word_bytes, np.uint8), offsets[1:], ord(" ")
        ).tobytes()
        starts, ends = (
            (offsets[indices] + indices).tolist()
            for indices in (start_indices, start_indices + lengths)
        )
        ngrams = (
            normalized[start:end] for start, end in zip(starts, ends, strict=True)
        )
        return pa.array(
            [hashlib.sha256(ngram).digest()[:16] for ngram in ngrams], pa.binary()
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `width`-word window within a text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their byte offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of `data` between byte `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `members`."""
    return np.frombuffer(
        data.translate(bytes(code in members for code in range(256))), bool
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their elements, returning each element's range index and value."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 mixer in which every input bit affects every output bit."""
    # The shifts and multipliers come from the SplitMix64 finalizer.
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def rolling_hashes(hashes: np.ndarray, width: int, base: int = HASH_BASE) -> np.ndarray:
    """Return an order-sensitive hash of `hashes[i : i + width]` for each `i`.

    The running time is independent of `width`.
    """
    num_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(num_windows, pow(base, -1, 1 << 64), np.uint64))
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers


def split_chunks(
    texts: pa.Array, separable: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into *chunks* between bytes `x` and `y` where `separable[x, y]` is true and `x`
    ends a visible character below U+0800.

    The split is lossless. If a tokenizer never merges across these boundaries, each distinct chunk
    only needs to be tokenized once. Returns the dictionary-encoded chunks and each text's bounds.
    """
    data, offsets = concat_text_bytes(texts)
    ends_visible_char = byte_membership_mask(data, bytes(range(0x21, 0x7F))).copy()
    ends_visible_char[1:] |= byte_membership_mask(data, bytes(range(0xC3, 0xE0)))[:-1]
    byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=[1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & separable.T.ravel()[byte_pairs]
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, chunk_offsets).view(pa.large_string())
    return chunks.dictionary_encode(), np.searchsorted(chunk_offsets, offsets)
