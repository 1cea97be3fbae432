"""A keyed permutation of an arbitrary range that each task can compute independently."""

from dataclasses import dataclass
from hashlib import sha512

import numpy as np

from tenderline.llm.arrays import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of 0 to `size` - 1, determined by `key`.

    A balanced Feistel network permutes the range rounded up to a power of four. Out-of-range results are
    permuted again until they are in range (cycle-walking), which takes under four passes on average.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to `values`."""
        return self._walk(values, self._round_keys())

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to `values`."""
        return self._walk(values, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        half_mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for round_key in round_keys:
                left, right = right, left ^ mix64(right ^ round_key) & half_mask
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
