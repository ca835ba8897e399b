"""Vectorized rank queries on an entropy-compressed sequence of symbols.

The wavelet tree is shaped by a Shannon code, so a symbol with relative frequency ``p`` takes
``ceil(log2(1 / p))`` bits and as many steps to query. It is stored level by level without
pointers. See Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).
"""

import numpy as np

LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with a precomputed rank at the start of each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())
        self.nbytes = self._words.nbytes + self._before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        in_word = np.bitwise_count(
            self._words.take(word_idx) & LOW_BIT_MASKS.take(positions & 63)
        )
        return self._before.take(word_idx) + in_word


class WaveletTree:
    """A rank index over a sequence, which must contain every symbol from 0 to its maximum."""

    def __init__(self, sequence: np.ndarray):
        self.counts = np.bincount(sequence)
        self._depths = (
            np.ceil(np.log2(len(sequence) / self.counts)).clip(min=1).astype(np.uint8)
        )
        self._codes = _build_prefix_codes(self._depths)
        self._levels = []
        codes = self._codes.take(sequence)
        for level in range(self._depths.max()):
            bits = codes & 1 << level != 0
            self._levels.append(BitVector(bits))
            n_remaining = self.counts[self._depths > level + 1].sum()
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])[
                :n_remaining
            ]
        symbols = np.arange(len(self.counts))
        self._origins = self._descend(symbols, np.zeros((1, len(symbols)), int))[0]

    @property
    def nbytes(self) -> int:
        """The size in bytes of the bit vectors, the only part that grows with the sequence."""
        return sum(level.nbytes for level in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[j]`` before ``positions[i, j]``."""
        return self._descend(symbols, positions) - self._origins.take(symbols)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        # Sort by depth so that the symbols still active at each level form a contiguous suffix.
        depths = self._depths.take(symbols)
        order = np.argsort(depths, kind="stable")
        codes = self._codes.take(symbols.take(order))
        offsets = positions.take(order, axis=1)
        n_finished = np.cumsum(np.bincount(depths))[:-1]
        for level, (bits, start) in enumerate(zip(self._levels, n_finished)):
            active = offsets[:, start:]
            n_ones = bits.rank(active)
            active -= n_ones
            active += (codes[start:] >> level & 1) * (bits.n_zeros + n_ones - active)
        result = np.empty_like(offsets)
        result[:, order] = offsets
        return result


def _build_prefix_codes(depths: np.ndarray) -> np.ndarray:
    """Build LSB-first prefix codes of the given lengths, with the leaves last in each level."""
    codes = np.zeros(len(depths), np.int32)
    nodes = np.zeros(1, np.int32)
    for level in range(depths.max()):
        leaf_symbols = np.flatnonzero(depths == level + 1)
        children = np.concatenate([nodes, nodes | 1 << level])
        nodes, codes[leaf_symbols] = np.split(
            children, [len(children) - len(leaf_symbols)]
        )
    return codes
