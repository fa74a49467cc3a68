"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

A count c is quantised to level 1 + floor(log c), and its key is inserted once per level up to that one. A lookup
probes levels upward from 1 until the first miss. Levels are therefore never underestimated, and the probability of
overestimating by d decays exponentially in d.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from revtide.llm.batches import mix64

# 2^64 divided by the golden ratio. Its multiples give each level of a key an independent hash.
_LEVEL_HASH_INCREMENT = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Builds and probes filters of counts for unsigned 64-bit keys. Default false positive rate: about 1 in 270."""

    base: float = 2.0
    bits_per_entry: int = 12
    hashes: int = 6

    def levels_of(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._floors(), counts, "right") - 1

    def counts_of(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        lower_bounds = self._floors()
        return ((lower_bounds[:-1] + lower_bounds[1:] - 1) / 2)[levels]

    def build(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a filter sized for the given distinct keys and return its packed bit array."""
        levels = self.levels_of(counts)
        bits = np.zeros((int(levels.sum()) * self.bits_per_entry // 64 + 8) * 64, bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for bit_indices in self._places(keys, level, len(bits)):
                bits[bit_indices] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def probe(
        self, bits: np.ndarray, keys: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each key's level, or 0 if absent. Key i's filter is ``sizes[i]`` bytes from ``bits[offsets[i]]``."""
        levels = np.zeros(len(keys), np.uint16)
        active = np.flatnonzero(sizes)
        for level in range(1, len(self._floors()) - 1):
            if not len(active):
                break
            is_present = np.ones(len(active), np.uint8)
            active_offsets = offsets[active]
            for bit_indices in self._places(
                keys[active], level, 8 * sizes[active].astype(np.uint64)
            ):
                is_present &= bits[active_offsets + (bit_indices >> 3)] >> (
                    bit_indices & 7
                ).astype(np.uint8)
            active = active[is_present.view(bool)]
            levels[active] = level
        return levels

    def _floors(self) -> np.ndarray:
        """Return the minimum count of each level, from level 0 up to a level beyond any 64-bit count."""
        return np.append(
            0, np.unique(np.ceil(self.base ** np.arange(64 / np.log2(self.base) + 1)))
        )

    def _places(
        self, keys: np.ndarray, level: int, num_bits: int | np.ndarray
    ) -> Iterator[np.ndarray]:
        hashes = mix64(keys + level * _LEVEL_HASH_INCREMENT % (1 << 64))
        stride = mix64(hashes)
        for _ in range(self.hashes):
            yield ((hashes >> 32) * num_bits >> 32).view(np.int64)
            hashes = hashes + stride
