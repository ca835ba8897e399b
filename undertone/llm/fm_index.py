"""FM-index over integer-encoded texts, with matching statistics computed by backward search.

The *matching statistic* at a text position is the length of the longest substring starting there
that occurs in the index. The search scans the text right to left and tracks the suffix array
interval of the current match. If the next symbol cannot be prepended, the match is truncated on the
right, which widens the interval. See Ohlebusch, Gog and Kügel, "Computing matching statistics and
maximal exact matches on compressed full-text indexes" (2010).

Each text also has an *ordinal*, and a match only counts if it occurs in a text with a lower one.
Texts are passed as one concatenated array plus their lengths, and all searches run in lockstep.
"""

import numpy as np

from undertone.llm.wavelet import WaveletTree

# Terminates each indexed text. In a query, it represents any symbol that is not in the index.
SENTINEL = 0
FANOUT = 16


class MinTree:
    """Range-minimum tree with ``FANOUT`` children per node. Each level is padded with zeros."""

    def __init__(self, values: np.ndarray):
        compact = values.astype(np.min_scalar_type(values.max()))
        self.values = np.pad(compact, (0, FANOUT - len(values) % FANOUT))
        self._blocks = self.values.reshape(-1, FANOUT)
        self._above = (
            MinTree(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None
        )

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the nearest index to each position whose value is below the corresponding bound.

        The search includes the position itself and moves in the direction of ``step`` (1 or -1).
        """
        nearest = positions.copy()
        pending = np.flatnonzero(self.values.take(positions) >= bounds)
        (blocks, offsets), bounds = (
            np.divmod(positions[pending], FANOUT),
            bounds[pending, None],
        )
        columns = np.arange(FANOUT)
        is_below = (self._blocks[blocks] < bounds) & (
            step * columns > step * offsets[:, None]
        )
        if len(misses := np.flatnonzero(~is_below.any(axis=1))):
            blocks[misses] = self._above.nearest_below(
                blocks[misses] + step, bounds[misses, 0], step
            )
            is_below[misses] = self._blocks[blocks[misses]] < bounds[misses]
        nearest[pending] = (
            blocks * FANOUT + columns[::step][is_below[:, ::step].argmax(axis=1)]
        )
        return nearest


class FmIndex:
    """Burrows-Wheeler index of one or more texts. Does not store the texts or their suffix array.

    Args:
        symbols: concatenated symbols of all texts. Every value from 1 to the maximum must occur.
        sizes: length of each text.
        ordinals: 1-based ordinal of each text.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, ordinals: np.ndarray):
        text = np.insert(symbols, np.cumsum(sizes), SENTINEL)
        suffix_array, lcp = build_suffix_array(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._firsts = np.cumsum(self.transform.counts) - self.transform.counts
        self._everything = np.array([[0], [len(text)]])
        self._common = MinTree(lcp)
        self._turns = MinTree(np.repeat(ordinals, sizes + 1).take(suffix_array))

    def matching_statistics(
        self, symbols: np.ndarray, sizes: np.ndarray, ordinals: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length at each position, against texts with a lower ordinal."""
        statistics = np.zeros(len(symbols), np.int32)
        ends = np.cumsum(sizes)
        intervals = np.repeat(self._everything, len(sizes), axis=1)
        searches = np.vstack(
            [ends - 1, ends - sizes, ordinals, np.zeros_like(ends), intervals]
        )
        while (searches := searches.compress(searches[0] >= searches[1], axis=1)).size:
            (position, _, ordinal, match_length), intervals = searches[:4], searches[4:]
            symbol = symbols.take(position)
            extended = self._firsts.take(symbol) + self.transform.rank(
                symbol, intervals
            )
            can_extend = (symbol != SENTINEL) & (
                self._turns.nearest_below(extended[0], ordinal, 1) < extended[1]
            )
            np.copyto(intervals, extended, where=can_extend)
            match_length += can_extend

            must_shorten = ~can_extend & (match_length > 0)
            if len(to_shorten := np.flatnonzero(must_shorten)):
                match_length[to_shorten], intervals[:, to_shorten] = self._shorten(
                    intervals[:, to_shorten]
                )
            statistics[position] = match_length
            position -= ~must_shorten
        return statistics

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and interval of each match's longest prefix with a wider interval."""
        lengths = self._common.values.take(intervals).max(axis=0)
        parent_intervals = [
            self._common.nearest_below(endpoint, np.maximum(lengths, 1), step)
            for endpoint, step in zip(intervals, (-1, 1))
        ]
        return lengths, np.where(lengths > 0, parent_intervals, self._everything)


def build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of ``text``.

    The text must end in ``SENTINEL``. Each ``SENTINEL`` is treated as a distinct symbol, so the
    number of prefix-doubling rounds is bounded by the longest segment between two sentinels.
    """
    sentinel_counts = np.cumsum(text == SENTINEL)
    ranks = [
        np.where(text == SENTINEL, sentinel_counts, sentinel_counts[-1] + text).astype(
            np.int32
        )
    ]
    while True:
        keys = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -(2 ** (len(ranks) - 1))
        )
        suffix_array = np.argsort(keys)
        dense_ranks = np.cumsum(
            np.diff(keys.take(suffix_array), prepend=0) > 0, dtype=np.int32
        )
        if dense_ranks[-1] == len(text):
            break
        ranks.append(np.empty_like(dense_ranks))
        ranks[-1][suffix_array] = dense_ranks

    prev_positions = suffix_array[:-1].copy()
    curr_positions = suffix_array[1:].copy()
    for level, rank in reversed(list(enumerate(ranks))):
        match_lengths = (
            rank.take(prev_positions) == rank.take(curr_positions)
        ) * 2**level
        prev_positions += match_lengths
        curr_positions += match_lengths
    return suffix_array, np.append(0, curr_positions - suffix_array[1:])
