"""Compute 64-bit hashes of the words and word shingles in a batch of texts.

A word is a sequence of Unicode letters, marks and numbers, lowercased for comparison.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from undertone.llm.batches import concat_ranges, slices, string_bytes

SHINGLE_WORDS = 5

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]+"
# Scripts written without spaces between words, plus the Japanese long-vowel mark.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Yi}]"
)
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``j`` has ``counts[j]`` consecutive words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte string ``data[start:end]`` in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    first_chunks = chunk_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix(first_chunks + (lengths + 1).astype(np.uint64) * GOLDEN_GAMMA)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        chunk_view[starts[span_indices] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    chunks = mix(chunks - offsets.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(
        chunks, np.cumsum(n_extra_chunks) - n_extra_chunks
    )
    return hashes


def segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Pad each character of an unspaced script with spaces so it becomes a separate word."""
    return pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase words. Texts must not be null."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_SEPARATORS, " "
    )
    empty, space = pa.array(["", " "], normalized.type)
    data, offsets = string_bytes(pc.binary_join_element_wise(normalized, empty, space))
    boundaries = np.flatnonzero(np.diff(IS_WORD_BYTE.take(data), prepend=False))
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    return WordSpans(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def shingle(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count per text.

    A text with fewer than ``width`` words produces one shingle containing all of its words.
    """
    padded_lengths = np.maximum(word_counts, width)
    text_starts = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum() + width, np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = word_hashes
    window_hashes = padded[:-width].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift - width]
    shingle_counts = padded_lengths - width + 1
    return (
        mix(window_hashes[concat_ranges(text_starts, shingle_counts)]),
        shingle_counts,
    )


def compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in order, including duplicates, and the shingle count per text.

    Requires at least one text. A text with no words produces one shingle, hashed from its raw
    bytes, so it only matches identical texts.
    """
    hashes, counts = [], []
    for batch in slices(texts):
        words = split_words(batch)
        batch_hashes, batch_counts = shingle(words.hashes(), words.counts, width)
        wordless_rows = np.flatnonzero(words.counts == 0)
        data, offsets = string_bytes(batch.take(wordless_rows))
        batch_hashes[np.cumsum(batch_counts)[wordless_rows] - 1] = hash_spans(
            data, offsets[:-1], offsets[1:]
        )
        hashes.append(batch_hashes)
        counts.append(batch_counts)
    return np.concatenate(hashes), np.concatenate(counts)
