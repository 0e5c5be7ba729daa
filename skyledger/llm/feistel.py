"""A keyed permutation of an integer range of any size, with no lookup table or coordination.

A Feistel network permutes integers of an even bit width. Cycle walking re-encrypts out-of-range
results until they fall within the range (Black and Rogaway, "Ciphers with arbitrary finite
domains", 2002), which takes fewer than four iterations on average.
"""

import hashlib

import numpy as np

from skyledger.llm.words import mix_hash64

ROUNDS = 8


class FeistelPermutation:
    """A bijection on the integers in `[0, size)`, determined by `key`."""

    def __init__(self, size: int, key: str):
        self._size = size
        self._half = (max(size - 1, 1).bit_length() + 1) // 2
        self._round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._round_keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"only numbers from 0 below {self._size} are permuted")
        mask = (1 << self._half) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ mix_hash64(right + round_key) & mask
            values[pending] = right << self._half | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
