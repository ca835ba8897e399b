"""Canonicalize license text using only built-in SQL functions.

Following the SPDX matching guidelines, two texts are the same license if they differ only in case,
whitespace, punctuation, list markers, copyright notices, holder names and equivalent spellings.
The canonical form contains only letters, numbers, and line and block delimiters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from undertone.llm.batches import sanitize_text

# A block is either a comment or the text between two comments or copyright notices.
BLOCK_DELIMITER = "\f"

# Maps word prefixes to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# The license phrases before and after a name or address that varies between copies.
HOLDER_NAME_CONTEXTS = {
    "neither the name": "nor the names of",
    "software is provided by": "as is",
    "in no event shall": "be liable",
    "free software foundation inc": "usa",
    "june 1991": "everyone is permitted",
    "february 1999": "everyone is permitted",
}

# Stems and words that indicate license terms, so are not part of a copyright holder's name.
LICENSE_TERM_STEMS = (
    "all rights|some rights|licen[cs]|permi[st]|redistribut|distribut|releas|availab|spdx|everyone"
    "|commercial|non-?commercial|proprietary|confidential|forbid|prohibit|restrict|unauthori"
)
LICENSE_TERM_WORDS = "this|these|is|are|may|must|shall|do|no|not|only|use|used|under|cc"
# A period after a year, initial, title or name suffix does not end a sentence.
ABBREVIATION_PATTERN = (
    r"(?:[\d,-]++|(?:\p{L}\.){0,4}\p{L}|inc|ltd|llc|co|corp|jr|sr|dr|al)\.(?!\S)"
)

# A symbol, year or placeholder distinguishes a copyright notice from a mention of copyright.
COPYRIGHT_SIGN_PATTERN = (
    r"(?:copyright[ \t:]*+(?=\(c\)|©|\d{4}|[<\[{])|©|\(c\)(?=[ \t]*+\d{4}))"
)
NO_LICENSE_TERM_PATTERN = rf"[ \t]*+(?![^\p{{L}}\s]*+(?:{LICENSE_TERM_STEMS}|(?:{LICENSE_TERM_WORDS})(?![\p{{L}}@])))"
# A notice ends at the end of its line or sentence, or before the first license term.
COPYRIGHT_NOTICE_PATTERN = rf"{COPYRIGHT_SIGN_PATTERN}(?:{NO_LICENSE_TERM_PATTERN}(?:{ABBREVIATION_PATTERN}|\S++(?<![.!?;]))){{0,24}}+(?:{NO_LICENSE_TERM_PATTERN}\S++)?"

COMMENT_PATTERN = (
    r"(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|(?:\n[ \t]*+(?:#|//|--[ \n]|;|%)[^\n]*+)++"
)
# Matches a list marker after any indentation, comment characters and bullets.
LIST_MARKER_PATTERN = r"\n[^\p{L}\p{N}(\n\f]*+\(?(?:\d{1,2}|[a-h])[.)][ \t]"


def canonicalize_text(text: Column | str) -> Column:
    """Normalize text to letters, numbers, and line and block delimiters. Null becomes empty."""
    lines = F.concat(F.lit("\n"), F.lower(sanitize_text(text)))
    lines = _replace_all(lines, {"\r\n": "\n", "\r": "\n", BLOCK_DELIMITER: ""})
    delimiter = f"\n{BLOCK_DELIMITER}\n"
    blocks = _regexp_replace_if_contains(
        lines,
        ("/*", "--", "#", "//", ";", "%"),
        COMMENT_PATTERN,
        f"{delimiter}$0{delimiter}",
    )
    blocks = _regexp_replace_if_contains(
        blocks, ("copyright", "©", "(c)"), COPYRIGHT_NOTICE_PATTERN, delimiter
    )
    spaced = _replace_all(
        F.regexp_replace(blocks, LIST_MARKER_PATTERN, "\n"), {"&": " and ", "\n": "\n "}
    )
    words = F.regexp_replace(spaced, r"[^a-z \n\f\p{L}\p{N}]+", " ")

    for phrases in HOLDER_NAME_CONTEXTS.items():
        before, after = (phrase.replace(" ", r"\s++") for phrase in phrases)
        longest_word = max(" ".join(phrases).split(), key=len)
        words = _regexp_replace_if_contains(
            words, [longest_word], rf"(?s)({before}).{{1,120}}?(\s{after}\b)", "$1$2"
        )

    def normalize_spelling(words: Column) -> Column:
        spellings = {f" {old}": f" {new}" for old, new in EQUIVALENT_SPELLINGS.items()}
        has_variant = words.rlike(f" (?:{'|'.join(EQUIVALENT_SPELLINGS)})")
        return F.when(has_variant, _replace_all(words, spellings)).otherwise(words)

    return _replace_all(_bind_once(words, normalize_spelling), {" ": ""})


def strip_delimiters(canonical: Column) -> Column:
    """Remove line and block delimiters, leaving only the letters and numbers to hash."""
    return _replace_all(canonical, {"\n": "", BLOCK_DELIMITER: ""})


def _regexp_replace_if_contains(
    text: Column, substrings, pattern: str, replacement: str
) -> Column:
    """Replace a pattern, skipping the regex for the many texts with none of the ``substrings``."""

    def replace_if_present(text: Column) -> Column:
        has_substring = F.array_contains(
            F.array(*(text.contains(substring) for substring in substrings)), True
        )
        return F.when(
            has_substring, F.regexp_replace(text, pattern, replacement)
        ).otherwise(text)

    return _bind_once(text, replace_if_present)


def _bind_once(value: Column, func) -> Column:
    """Pass ``value`` to ``func`` as a lambda argument so that it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
