"""Surface-level quality signals that separate prose from noise in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from undertone.llm.batches import parent_indices, string_bytes
from undertone.llm.shingles import SHINGLE_WORDS, shingle, split_words

# Each character class produces one signal: the fraction of a text's bytes in that class.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20

SIGNALS = (
    *CHARACTER_CLASSES,
    "word_bytes",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_shingles",
    "brevity",
)

CLASS_OF_BYTE = np.zeros(256, np.uint8)
for number, members in enumerate(CHARACTER_CLASSES.values(), 1):
    CLASS_OF_BYTE[list(members.encode())] = number


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per text, all in [0, 1]. Texts with no words have brevity 1."""
    data, offsets = string_bytes(texts)
    text_lengths = np.diff(offsets)
    n_classes = len(CHARACTER_CLASSES) + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_classes, text_lengths
    ) + CLASS_OF_BYTE.take(data)
    class_counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    words = split_words(texts)
    text_indices = parent_indices(words.counts)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    is_doubled = (np.diff(hashes, prepend=hashes[:1]) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    word_masks = (
        word_lengths <= SHORT_WORD_BYTES,
        word_lengths >= LONG_WORD_BYTES,
        is_doubled,
    )
    return np.column_stack(
        [
            class_counts[:, 1:] / np.maximum(text_lengths, 1)[:, None],
            np.bincount(text_indices, word_lengths, len(texts))
            / np.maximum(text_lengths, 1),
            *(
                np.bincount(text_indices, mask, len(texts))
                / np.maximum(words.counts, 1)
                for mask in word_masks
            ),
            _duplicate_fraction(hashes, words.counts),
            _duplicate_fraction(*shingle(hashes, words.counts, SHINGLE_WORDS)),
            1 / np.sqrt(1 + words.counts),
        ]
    )


def _duplicate_fraction(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    text_indices = parent_indices(sizes)
    sorted_keys = np.sort(text_indices << 40 | (hashes >> 24).astype(int))
    n_duplicates = np.bincount(
        text_indices, np.diff(sorted_keys, prepend=-1) == 0, len(sizes)
    )
    return n_duplicates / np.maximum(sizes, 1)
