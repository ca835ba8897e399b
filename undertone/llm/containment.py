"""MinHash containment search for small shingle sets within long texts, partitioned by size.

MinHash estimates Jaccard similarity, and the similarity implied by a given containment depends on
both set sizes. Items are therefore partitioned by size, texts are split into windows sized for each
partition, and each partition uses enough hash functions for its lowest similarity. See Zhu et al.,
"LSH Ensemble: Internet-scale domain search" (2016).

One matching MinHash value makes a candidate, so windows need not overlap: the match probability
accumulates over all windows containing part of an item. Each hash function multiplies by an odd
constant, with integer wraparound.

The smallest size class uses single-shingle sets and windows, where the shingle is its own minimum.
Larger items can also use it through prefix filtering, with one set per prefix shingle. The prefix
is one longer than the number of shingles a text may be missing, so there are no false negatives
even though the remaining shingles generate no candidates.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from undertone.llm.batches import parent_indices, concat_ranges
from undertone.llm.shingles import mix

MAX_WINDOW = 256
SINGLE_SHINGLE_KEY = 0


class SizePartition(NamedTuple):
    """Search parameters for similarly sized items with shingles of ``width`` words."""

    width: int
    size_class: int
    window: int
    n_functions: int
    containment: float

    @classmethod
    def tuned(
        cls,
        width: int,
        size_class: int,
        sizes: range,
        containment: float,
        false_negative_rate: float,
    ) -> "SizePartition":
        """Create a partition tuned for items whose shingle counts are in ``sizes``."""
        if size_class == SINGLE_SHINGLE_KEY:
            return cls(width, size_class, 1, 1, containment)
        window = min(2 * sizes[-1], MAX_WINDOW)
        min_similarity = containment * sizes[0] / (window + sizes[0])
        n_functions = math.ceil(-math.log(false_negative_rate) / min_similarity)
        return cls(width, size_class, window, n_functions, containment)

    def most_minima(self, n_items: int, n_shingles: int) -> int:
        """Return an upper bound on the MinHash count for items with ``n_shingles`` in total."""
        if self.size_class == SINGLE_SHINGLE_KEY:
            return n_items + math.ceil((1 - self.containment) * n_shingles)
        return n_items * self.n_functions

    @property
    def multipliers(self) -> np.ndarray:
        """The odd multipliers that define the hash functions."""
        return mix(np.arange(1, self.n_functions + 1, dtype=np.uint64)) | 1

    def windows(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and column of positions, given shingles per text."""
        n_windows = -(-lengths // self.window)
        ends = np.cumsum(lengths)
        text_indices = parent_indices(n_windows)
        starts = (ends - lengths)[text_indices] + self.window * concat_ranges(
            0, n_windows
        )
        return text_indices, np.minimum(
            starts + np.arange(self.window)[:, None], ends[text_indices] - 1
        )

    def window_minima(self, shingle_matrix: np.ndarray) -> np.ndarray:
        """Compute the MinHash of each column of shingles for each hash function."""
        return np.array(
            [
                (shingle_matrix * multiplier).min(axis=0)
                for multiplier in self.multipliers.astype(shingle_matrix.dtype)
            ]
        )

    def item_minima(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and column of MinHash values for each set representing an item."""
        starts = np.cumsum(sizes) - sizes
        multipliers = self.multipliers.astype(shingles.dtype)
        if self.size_class == SINGLE_SHINGLE_KEY:
            max_missing = np.floor((1 - self.containment) * sizes + 1e-6).astype(int)
            prefix_lengths = np.minimum(max_missing + 1, sizes)
            return (
                parent_indices(prefix_lengths),
                multipliers[:, None] * shingles[concat_ranges(starts, prefix_lengths)],
            )
        minhashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        return np.arange(len(sizes)), np.array(minhashes)

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Invert 64-bit MinHash values to shingles. Many hash functions select the same shingle."""
        inverses = [
            pow(multiplier, -1, 2**64) for multiplier in self.multipliers.tolist()
        ]
        return minhashes * np.array(inverses, np.uint64)[:, None]


class PartitionIndex:
    """An in-memory index of one partition's items by 32-bit MinHash, searched within a task."""

    def __init__(
        self, partition: SizePartition, shingles: np.ndarray, sizes: np.ndarray
    ):
        self.partition = partition
        self._shingles = shingles
        self.sizes = sizes
        self._starts = np.cumsum(sizes) - sizes
        item_indices, minhashes = partition.item_minima(
            shingles.astype(np.uint32), sizes
        )
        keys = (np.arange(len(minhashes))[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_items = item_indices[order % len(item_indices)]
        # A bitmap filter on the low bits of each MinHash avoids most binary searches.
        bitmap = np.zeros(2 ** min(len(keys).bit_length() + 5, 32), bool)
        bitmap[minhashes & (len(bitmap) - 1)] = True
        self._sieve = np.packbits(bitmap, bitorder="little")

    def search(
        self, shingles: np.ndarray, lengths: np.ndarray, containment: float
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, exact overlap) for candidates meeting ``containment``."""
        starts = np.cumsum(lengths) - lengths
        for text_index, candidates in self._candidates(shingles, lengths):
            candidate_sizes = self.sizes[candidates]
            candidate_shingles = self._shingles[
                concat_ranges(self._starts[candidates], candidate_sizes)
            ]
            is_present = np.isin(
                candidate_shingles,
                shingles[starts[text_index] :][: lengths[text_index]],
            )
            n_shared = np.bincount(
                parent_indices(candidate_sizes)[is_present], minlength=len(candidates)
            )
            for match_index in np.flatnonzero(
                n_shared / candidate_sizes >= containment
            ):
                yield text_index, candidates[match_index], n_shared[match_index]

    def _candidates(
        self, shingles: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, item indices) for each text that shares a MinHash with any item."""
        keys, (text_indices, positions) = self._keys, self.partition.windows(lengths)
        minhashes = self.partition.window_minima(shingles.astype(np.uint32)[positions])

        bit = minhashes & (8 * len(self._sieve) - 1)
        hash_indices, window_indices = np.nonzero(
            self._sieve.take(bit >> 3) >> (bit.astype(np.uint8) & 7) & 1
        )
        probe_keys = hash_indices << 32 | minhashes[hash_indices, window_indices]
        key_starts = np.searchsorted(keys, probe_keys).clip(max=len(keys) - 1)
        hits = np.unique(
            (text_indices[window_indices] << 32 | key_starts)[
                keys[key_starts] == probe_keys
            ]
        )
        hit_texts, key_starts = np.divmod(hits, 2**32)
        key_counts = np.searchsorted(keys, keys[key_starts], "right") - key_starts
        for text_index, start, count in zip(
            *np.unique(hit_texts, return_index=True, return_counts=True)
        ):
            hit_slice = slice(start, start + count)
            yield text_index, np.unique(
                self._key_items[
                    concat_ranges(key_starts[hit_slice], key_counts[hit_slice])
                ]
            )
