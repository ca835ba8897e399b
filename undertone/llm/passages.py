"""Split texts into overlapping passages so that identical windows get the same anchor.

Texts are tokenized on ASCII whitespace without normalization. A window's *anchor* is its minimizer
(minimum shingle hash), so it depends only on the words in that window. A *passage* is a run of
consecutive windows with the same anchor. See Roberts et al., "Reducing storage requirements for
biological sequence comparison" (2004).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from undertone.kernels.arrays import to_lists
from undertone.llm.batches import parent_indices, concat_ranges, string_bytes
from undertone.llm.shingles import hash_spans, shingle

IS_SPACE_BYTE = np.array([bytes([byte]).isspace() for byte in range(256)])


class SpacedWords(NamedTuple):
    """Tokenized texts as a flat ``words`` array, with ``counts[j]`` words for text ``j``."""

    words: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SpacedWords":
        """Tokenize texts on ASCII whitespace. Texts must not be null."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(int),
        )

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word in ``words``."""
        return np.cumsum(self.counts) - self.counts

    def n_windows(self, window_size: int) -> np.ndarray:
        """Count the sliding windows of ``window_size`` words in each text."""
        return np.maximum(self.counts - window_size + 1, 0)

    def joined(self, indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated texts of ``word_counts`` words."""
        word_lists = to_lists(self.words.take(indices), word_counts)
        return pc.binary_join(word_lists, pa.scalar(" ", self.words.type))


class Runs(NamedTuple):
    """Run-length encoding of a batch of lists.

    Run ``i`` is ``sizes[i]`` copies of ``values[i]``, at offset ``starts[i]`` in list ``rows[i]``.
    """

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray) -> "Runs":
        """Run-length encode flattened lists whose lengths are given by ``counts``."""
        positions = concat_ranges(0, counts)
        run_starts = np.flatnonzero((values != np.roll(values, 1)) | (positions == 0))
        rows = np.searchsorted(np.cumsum(counts), run_starts, "right")
        return cls(
            rows,
            positions[run_starts],
            np.diff(run_starts, append=len(values)),
            values[run_starts],
        )

    def select(self, indexer: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(field[indexer] for field in self))

    def at_most(self, max_size: int) -> "Runs":
        """Split runs longer than ``max_size`` into chunks of at most that size."""
        n_chunks = -(-self.sizes // max_size)
        rows, starts, sizes, values = self.select(parent_indices(n_chunks))
        offsets = max_size * concat_ranges(0, n_chunks)
        return Runs(
            rows, starts + offsets, np.minimum(sizes - offsets, max_size), values
        )


def remove_words(texts: pa.Array, is_removed: np.ndarray) -> pa.Array:
    """Remove the words flagged by ``is_removed``, along with their trailing whitespace."""
    data, offsets = string_bytes(texts)
    is_space = IS_SPACE_BYTE.take(data)
    is_text_start = np.zeros(len(data), bool)
    is_text_start[offsets[offsets < len(data)]] = True
    is_word_start = ~is_space & (is_text_start | np.roll(is_space, 1))

    span_starts = np.flatnonzero(is_text_start | is_word_start)
    sizes = np.diff(span_starts, append=len(data))
    keep_mask = np.ones(len(span_starts), bool)
    keep_mask[is_word_start[span_starts]] = ~is_removed
    new_offsets = np.append(0, np.cumsum(sizes * keep_mask))[
        np.searchsorted(span_starts, offsets)
    ]
    buffers = map(pa.py_buffer, (new_offsets, data[np.repeat(keep_mask, sizes)]))
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(texts.type)


def build_anchored_runs(
    texts: SpacedWords, window_size: int, anchor_words: int
) -> Runs:
    """Group consecutive windows with the same anchor into runs, one per passage.

    Runs are capped so that each passage has fewer than ``2 * window_size`` words.
    """
    data, offsets = string_bytes(texts.words)
    word_hashes = hash_spans(data, offsets[:-1], offsets[1:])
    min_hashes, n_shingles = shingle(word_hashes, texts.counts, anchor_words)
    shingles_per_window = window_size - anchor_words + 1
    span = 1
    while step := min(span, shingles_per_window - span):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    n_windows = texts.n_windows(window_size)
    anchors = min_hashes.take(
        concat_ranges(np.cumsum(n_shingles) - n_shingles, n_windows)
    )
    return Runs.of(anchors.view(np.int64), n_windows).at_most(shingles_per_window)
