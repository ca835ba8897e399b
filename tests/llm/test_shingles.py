"""Word and shingle hashes are equal if and only if the underlying words are equal."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import extract_shingles
from undertone.llm.batches import slices
from undertone.llm.shingles import compute_shingles

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "É",
    "漢",
    "7",
    "abcdefgh",
    " ",
    " ",
    ", ",
    "\n",
    "\u00a0",
    "—",
    "\x00",
]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1),
    st.integers(1, 5),
)
def test_hashes_and_shingles_correspond_one_to_one(texts, width):
    hashes, shingle_counts = compute_shingles(pa.array(["skipped", *texts])[1:], width)
    expected = [extract_shingles(text, width) for text in texts]
    assert shingle_counts.tolist() == [len(shingles) for shingles in expected]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(zip(hashes.tolist(), all_shingles)))
        == len(set(all_shingles))
        == len(np.unique(hashes))
    )


def test_slices_preserve_all_values_and_respect_soft_size_limit():
    values = pa.array(["x" * size for size in (3, 0, 50, 4, 4, 4, 0)] + [None])
    chunks = [chunk.to_pylist() for chunk in slices(values, 8)]
    assert sum(chunks, []) == values.to_pylist()
    assert all(len("".join(chunk[:-1])) < 8 for chunk in chunks)
