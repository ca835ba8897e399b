"""Count tokens for a word-level BPE ``tokenizer.json`` without materializing the tokens.

A word starts as one symbol per byte, and every merge removes one. A text's token count is therefore
its initial symbol count, minus the number of merges, plus the number of special tokens.
"""

import json
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from undertone.llm.batches import map_slices, sanitize_text
from undertone.llm.merging import PairRanks, merge_pairs, map_with_cache
from undertone.llm.splitting import make_splitter

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onward.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# CLIP's normalizer pipeline, the only one supported.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")

# Matches any whitespace other than a single space.
IRREGULAR_WHITESPACE = regex.compile(r"\s{2,}|[^\S ]")
# BPE runs once per distinct word in a slice, so large slices are more efficient.
SLICE_BYTES = 2**21


@dataclass(frozen=True)
class MergeRules:
    """A tokenizer's pre-tokenization and BPE merge rules.

    Attributes:
        special_strings: special tokens; each occurrence in the raw text counts as one token.
        word_pattern: regex that matches words in the normalized text between special tokens.
        byte_symbols: the symbol ID of each byte inside a word.
        final_symbols: the symbol ID of each byte at the end of a word.
        ranks: the rank of each mergeable symbol pair.
        products: the ID of the merged symbol, indexed by rank.
    """

    special_strings: list[str]
    word_pattern: str
    byte_symbols: list[int]
    final_symbols: list[int]
    ranks: PairRanks
    products: list[int]


def read_merge_rules(path: str) -> MergeRules:
    """Load merge rules from a local ``tokenizer.json``. Raises if its pipeline is unsupported."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_supported(config):
        raise ValueError(
            f"{path} is no lower-casing, word-splitting, byte-level BPE tokenizer."
        )
    model = config["model"]
    vocab = model["vocab"]
    word_suffix = model["end_of_word_suffix"] or ""
    unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    alphabet = [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]
    ranks = [{} for _ in range(max(vocab.values()) + 1)]
    merged_ids = []
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[vocab[left]][vocab[right]] = rank
        merged_ids.append(vocab[left + right])
    return MergeRules(
        special_strings=[token["content"] for token in config["added_tokens"]],
        word_pattern=config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        byte_symbols=[vocab[char] for char in alphabet],
        final_symbols=[vocab[char + word_suffix] for char in alphabet],
        ranks=ranks,
        products=merged_ids,
    )


def _is_supported(config: dict) -> bool:
    match config:
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {"type": "Split", "behavior": "Removed", "invert": True},
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {"type": "BPE", **options},
            "added_tokens": added,
        }:
            return (
                normalizers == NORMALIZERS
                and not any(map(options.get, UNSUPPORTED_OPTIONS))
                and not any(
                    token[flag] for token in added for flag in UNSUPPORTED_TOKEN_FLAGS
                )
            )
    return False


def count_tokens(spark: SparkSession, text: Column | str, rules: MergeRules) -> Column:
    """Return the token count of each text as ``bigint``, or 0 if it is null, empty or blank.

    No BOS or EOS token is added, and long texts and words are not truncated. Rows are processed
    independently, so duplicate rows, extra columns and empty tables need no special handling.

    The broadcast size depends on the rules, not on the corpus.
    """
    broadcast_rules = spark.sparkContext.broadcast(
        (rules.byte_symbols, rules.final_symbols, rules.ranks, rules.products)
    )
    longest_first = sorted(rules.special_strings, key=len, reverse=True)
    special_pattern = regex.compile(
        "|".join(map(regex.escape, longest_first)) or "(?!)"
    )
    split = make_splitter(rules.word_pattern)
    cache = {}

    def count_slice_tokens(texts: pa.Array) -> pa.Array:
        byte_symbols, final_symbols, ranks, merged_ids = broadcast_rules.value

        def count_word_tokens(word: bytes) -> int:
            symbols = [byte_symbols[byte] for byte in word]
            symbols[-1] = final_symbols[word[-1]]
            return len(symbols) - merge_pairs(symbols, ranks, merged_ids)

        word_lists, n_special = [], []
        for segments in map(special_pattern.split, texts.to_pylist()):
            words = []
            for segment in segments:
                words += split(_normalize(segment))
            word_lists.append(words)
            n_special.append(len(segments) - 1)

        words_by_text = pa.array(word_lists, pa.list_(pa.string()))
        encoded = words_by_text.values.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.binary())
        counts = map_with_cache(distinct_words.to_pylist(), cache, count_word_tokens)
        prefix_sums = np.cumsum(
            np.append(0, np.array(counts, int)[encoded.indices.to_numpy()])
        )
        return pa.array(
            np.diff(prefix_sums[words_by_text.offsets.to_numpy()]) + n_special
        )

    return map_slices(count_slice_tokens, sanitize_text(text), "bigint", SLICE_BYTES)


def _normalize(text: str) -> str:
    normalized = IRREGULAR_WHITESPACE.sub(" ", unicodedata.normalize("NFC", text))
    # The tokenizer lowercases per character, so a capital sigma never becomes a final sigma.
    return normalized.replace("Σ", "σ").lower()
