"""Byte-level BPE encoding and decoding from a rank file, with tiktoken-compatible token ids.

Encoding has two stages. First, a minimal perfect hash looks up all pre-tokens of a slice in the
vocabulary at once. Only those not found go through BPE merging, which uses a heap over a linked
list of their bytes.
"""

import base64
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from undertone.kernels.arrays import to_lists
from undertone.llm.batches import map_slices, string_bytes, sanitize_text
from undertone.llm.merging import MERGED_AWAY, PairRanks, merge_pairs, map_with_cache
from undertone.llm.perfect_hash import find_seeds, compute_slots
from undertone.llm.shingles import hash_spans
from undertone.llm.splitting import make_splitter

# GPT-2 pre-tokenization: contractions, and runs of letters, numbers, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
# Each distinct pre-token is looked up once per slice, so larger slices are more efficient.
SLICE_BYTES = 2**21


def read_rank_file(path: str) -> dict[bytes, int]:
    """Read token ranks from a local file with one ``<base64 token> <rank>`` entry per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class ByteBpe:
    """BPE column functions. Broadcast size depends on the vocabulary, not on the corpus."""

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in byte_ids:
            raise ValueError(
                f"The vocabulary has no token for the byte {byte_ids.index(None)}."
            )
        vocab = [UNKNOWN_TOKEN] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            vocab[rank] = token

        keys = _hash_strings(pa.array(list(ranks)))
        seeds = find_seeds(keys)
        slot_ids = np.empty(len(ranks), np.int32)
        slot_ids[compute_slots(keys, seeds)] = list(ranks.values())

        self._split = make_splitter(pattern)
        self._tokens = spark.sparkContext.broadcast(pa.array(vocab, pa.binary()))
        self._perfect_hash = spark.sparkContext.broadcast((seeds, slot_ids))
        self._merges = spark.sparkContext.broadcast(
            (byte_ids, _build_pair_ranks(ranks, len(vocab)))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids. Null or empty text yields an empty array.

        Special tokens are treated as ordinary text, and long texts or words are never truncated.
        Rows are encoded independently, so duplicate rows, extra columns and empty DataFrames need
        no special handling.
        """
        return map_slices(
            self._encoder(), sanitize_text(text), "array<int>", SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null or empty array yields empty bytes.

        Null or unknown ids decode to U+FFFD. The result is binary because a partial token sequence
        may not end on a character boundary.
        """
        return map_slices(self._decoder(), ids, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one Python worker, returning ``struct<ids, decoded>``."""
        encode, decode = self._encoder(), self._decoder()

        def round_trip_slice(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        return_type = "struct<ids: array<int>, decoded: binary>"
        return map_slices(
            round_trip_slice, sanitize_text(text), return_type, SLICE_BYTES
        )

    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        split, cache = self._split, {}
        tokens = self._tokens
        perfect_hash = self._perfect_hash
        merges = self._merges

        def encode_slice(texts: pa.Array) -> pa.Array:
            byte_ids, pair_ranks = merges.value
            rank_to_id = range(len(pair_ranks))

            def encode_piece(piece: bytes) -> bytes:
                symbols = [byte_ids[byte] for byte in piece]
                merge_pairs(symbols, pair_ranks, rank_to_id)
                return array(
                    "i", [id_ for id_ in symbols if id_ != MERGED_AWAY]
                ).tobytes()

            pieces = pa.array(map(split, texts.to_pylist()), pa.list_(pa.string()))
            dict_encoded = pieces.values.dictionary_encode()
            distinct = dict_encoded.dictionary.cast(pa.binary())
            matched_ids, is_token = _look_up_token_ids(
                distinct, tokens.value, *perfect_hash.value
            )
            merged = map_with_cache(
                distinct.filter(~is_token).to_pylist(), cache, encode_piece
            )
            ids = _interleave(matched_ids, is_token, merged).take(dict_encoded.indices)
            return pa.ListArray.from_arrays(
                ids.offsets.take(pieces.offsets), ids.values
            )

        return encode_slice

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        tokens = self._tokens

        def decode_slice(id_lists: pa.Array) -> pa.Array:
            unk_id = len(tokens.value) - 1
            ids = pc.list_flatten(id_lists).fill_null(unk_id).to_numpy()
            token_bytes = tokens.value.take(
                np.where((ids < 0) | (ids > unk_id), unk_id, ids)
            )
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            return pc.binary_join(to_lists(token_bytes, sizes), b"")

        return decode_slice


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = string_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _build_pair_ranks(ranks: dict[bytes, int], n_ids: int) -> PairRanks:
    """Map every mergeable pair of token ids to the rank of the token it produces."""
    pair_ranks = [{} for _ in range(n_ids)]
    for token, rank in ranks.items():
        for pos in range(1, len(token)):
            if token[:pos] in ranks and token[pos:] in ranks:
                pair_ranks[ranks[token[:pos]]][ranks[token[pos:]]] = rank
    return pair_ranks


def _look_up_token_ids(
    pieces: pa.Array, tokens: pa.Array, seeds: np.ndarray, slot_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the pre-tokens found in the vocabulary, and a mask of those pre-tokens."""
    ids = slot_ids[compute_slots(_hash_strings(pieces), seeds)]
    is_token = pc.equal(tokens.take(ids), pieces).to_numpy(zero_copy_only=False)
    return ids[is_token], is_token


def _interleave(
    matched_ids: np.ndarray, is_token: np.ndarray, merged: list[bytes]
) -> pa.Array:
    """Combine the lookup and merge results into one id list per pre-token, in input order."""
    data, offsets = string_bytes(pa.array(merged, pa.binary()))
    ids = np.concatenate([matched_ids, data.view(np.int32)])
    sizes = np.concatenate(
        [np.ones(len(matched_ids), int), np.diff(offsets) // ids.itemsize]
    )
    position = np.where(
        is_token, np.cumsum(is_token), len(matched_ids) + np.cumsum(~is_token)
    )
    return to_lists(pa.array(ids), sizes).take(position - 1)
