"""Column functions for splitting text into lines, tokens and terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters and numbers, optionally joined by single hyphens or apostrophes.
# Possessive quantifiers prevent a regex stack overflow on very long tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+"
LINE_END_PATTERN = r"\r\n|\r|\n"
# A term is three or more letters.
TERM_PATTERN = r"\p{L}{3,}+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_lines(content: Column | str) -> Column:
    """Split a text file's content into lines, dropping the byte order mark and line endings."""
    body = F.regexp_replace(null_to_empty(content), r"\A\uFEFF", "")
    lines = F.split(body, LINE_END_PATTERN)
    last_is_empty = (F.element_at(lines, -1) == "").cast("int")
    return F.slice(lines, 1, F.size(lines) - last_is_empty)


def tokenize(text: Column | str) -> Column:
    """Extract tokens from raw text in order, without normalizing them."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(TOKEN_PATTERN), 0)


def letter_runs(text: Column | str) -> Column:
    """Extract lowercased runs of three or more letters, used as terms when there is no lexicon."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(TERM_PATTERN), 0)


def split_terms(text: Column | str) -> Column:
    """Split a cleaned line into terms on single spaces.

    Leading and inner empty terms are kept and trailing ones are dropped. An empty or null line
    yields a single empty term; a line containing only spaces yields an empty array.
    """
    line = null_to_empty(text)
    only_spaces = line.rlike(r"\A ++\z")
    return F.when(only_spaces, F.array()).otherwise(F.split(F.rtrim(line), " "))


def strip_non_letters(token: Column | str) -> Column:
    """Remove digits, hyphens and other non-letters from a token."""
    return F.regexp_replace(token, r"\P{L}", "")


def is_term(token: Column | str) -> Column:
    """Check whether a token contains only letters and is long enough to be a term."""
    return F.regexp_like(token, F.lit(rf"\A{TERM_PATTERN}\z"))


def term_frequencies(terms_col: str) -> Column:
    """Count each distinct term in an array column, returning an array of ``struct<term, tf>``.

    Run-length encoding the sorted array keeps the work within the row, whereas exploding the terms
    and grouping by document would shuffle the whole corpus. The single-element arrays act as let
    bindings, so each value is computed once per row even if the optimizer inlines the expression.
    """
    return F.expr(f"""
        transform(array(sort_array(`{terms_col}`)), sorted ->
            transform(
                array(filter(
                    sequence(0, size(sorted)),
                    i -> i = 0 OR i = size(sorted) OR sorted[i] != sorted[i - 1])),
                edges -> transform(
                    slice(edges, 2, size(edges)),
                    (edge, run) -> struct(
                        sorted[edge - 1] AS term, bigint(edge - edges[run]) AS tf))
            )[0]
        )[0]
        """)
