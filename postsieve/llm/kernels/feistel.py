"""Keyed permutation of 0..n-1 with no lookup table (Black and Rogaway, "Ciphers with arbitrary finite domains")."""

from hashlib import blake2b

import numpy as np

from postsieve.llm.kernels.arrays import mix

_ROUNDS = 8


class FeistelPermutation:
    """A Feistel network on the smallest even bit width that fits `size` values, cycle-walking to stay in range."""

    def __init__(self, size, key):
        self.size = size
        self._half = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
        self._round_keys = np.frombuffer(
            blake2b(str(key).encode(), digest_size=8 * _ROUNDS).digest(), "<u8"
        )

    def forward(self, indices):
        return self._walk(indices, self._round_keys)

    def backward(self, indices):
        return self._walk(indices, self._round_keys[::-1])

    def _walk(self, indices, round_keys):
        values = np.asarray(indices, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        mask = (np.uint64(1) << self._half) - np.uint64(1)
        while len(pending):
            left = values[pending] >> self._half
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix(right + key) & mask)
            # Swap the halves so that the same network with reversed round keys computes the inverse.
            values[pending] = right << self._half | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
