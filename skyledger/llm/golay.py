"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its nearest codeword. Two
words that differ in at most 2 bits have a midpoint whose nearest codeword is within distance 4 of
both, and any word has at most six codewords within that distance (Berkovich and El-Qawasmeh,
"Reversing the error-correction scheme for a fault-tolerant indexing", 2000).

A fingerprint is split into three segments. By the pigeonhole principle, similar fingerprints have
some segments that match exactly and some that differ in at most 2 bits in total. A key concatenates
the exact segments unchanged and the fuzzy segments as 12-bit codeword indices, using any codeword
within distance 4 for one segment and the nearest codeword for the others. Both fingerprints then
generate the key of their midpoint.
"""

from itertools import combinations

import numpy as np

GENERATOR_POLYNOMIAL = 0b1100_0111_0101
CODE_BITS, PARITY_BITS, INDEX_BITS = 23, 11, 12

# (bit offset, width) of each segment. Segments are zero-padded to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# (max Hamming distance, guaranteed exact segment matches, guaranteed fuzzy segment matches)
PIGEONHOLES = ((2, 1, 2), (4, 0, 2), (8, 0, 1))


class GolayKeys:
    """Generates keys such that fingerprints within `max_distance` bits share at least one."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= PIGEONHOLES[-1][0]:
            raise ValueError(f"max_distance must be from 0 to {PIGEONHOLES[-1][0]}")
        _, num_exact, num_fuzzy = next(
            row for row in PIGEONHOLES if max_distance <= row[0]
        )
        segment_ids = range(len(SEGMENTS))
        self._layouts = [
            (exact_ids, fuzzy_ids)
            for exact_ids in combinations(segment_ids, num_exact)
            for fuzzy_ids in combinations(
                [i for i in segment_ids if i not in exact_ids], num_fuzzy
            )
        ]
        self._errors = _build_syndrome_table()

    def near_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return six indices per word for the codewords within distance 4, nearest first.

        The nearest codeword is repeated if there are no others.
        """
        return (words[:, None] ^ self._errors[_compute_syndromes(words)]) >> PARITY_BITS

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of signed `fingerprints` (at most 33 each) and each key's fingerprint."""
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS
        ]
        codes = [self.near_codewords(segment) for segment in segments]
        key_columns = []
        for layout_id, (exact_ids, fuzzy_ids) in enumerate(self._layouts):
            for probe_id in fuzzy_ids:
                key = np.full((len(fingerprints), 1), layout_id)
                for i in exact_ids:
                    key = key << CODE_BITS | segments[i][:, None]
                for i in fuzzy_ids:
                    key = key << INDEX_BITS | (
                        codes[i] if i == probe_id else codes[i][:, :1]
                    )
                key_columns.append(key)
        keys = np.sort(np.hstack(key_columns))
        is_distinct = np.diff(keys, prepend=-1) != 0
        return keys[is_distinct], np.repeat(fingerprints, is_distinct.sum(axis=1))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(PARITY_BITS, CODE_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - PARITY_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to six columns of error patterns of weight <= 4, lowest weight first."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(CODE_BITS), weight)
    ]
    table = [[] for _ in range(1 << PARITY_BITS)]
    for pattern, syndrome in zip(
        patterns, _compute_syndromes(np.array(patterns)), strict=True
    ):
        table[syndrome].append(pattern)
    return np.array([np.resize(errors, 6) for errors in table])
