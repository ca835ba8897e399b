"""Pre-tokenize text with a tokenizer's regex, using tokenizer-compatible Unicode classes.

The ``regex`` module adopts new Unicode versions early. Tokenizer libraries use older Unicode
tables, in line with Arrow's, and treat newly added letters and numbers as symbols.
"""

import re
import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"


def make_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that finds all matches of ``pattern``, which must have no capture groups."""
    compiled = regex.compile(pattern)
    newer_chars_re = _newer_unicode_pattern()

    def split(text: str) -> list[str]:
        if _is_latin_1(text) or not newer_chars_re.search(text):
            # Holding the GIL between matches cuts matching time by a third.
            return compiled.findall(text, concurrent=False)
        matches = compiled.finditer(newer_chars_re.sub(PLACEHOLDER_SYMBOL, text))
        return [text[match.start() : match.end()] for match in matches]

    return split


def _is_latin_1(text: str) -> bool:
    return len(text.encode("latin-1", "ignore")) == len(text)


@cache
def _newer_unicode_pattern() -> re.Pattern:
    """Build a pattern matching characters that are alphanumeric in ``regex`` but not in Arrow."""
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    code_points = list(
        map(
            ord,
            alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist(),
        )
    )
    runs = filter(
        len, np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    )
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return re.compile(f"[{ranges}]" if ranges else "(?!)")
