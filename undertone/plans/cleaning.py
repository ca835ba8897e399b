"""Batch job that cleans raw labelled lines and writes their terms to per-class files."""

from pyspark.sql import DataFrame

from undertone.operators.cleaning import extract_terms
from undertone.sources.lexicons import Lexicons
from undertone.sources.text_files import read_term_lines, write_term_lines


def clean_lines(lines: DataFrame, lexicons: Lexicons, output: str) -> DataFrame:
    """Write one cleaned line per input row and return the written data.

    ``lines`` needs ``corpus``, ``label`` and ``text``, plus columns that uniquely identify each
    line. Output is partitioned by corpus and label and supersedes any previous output. Write
    errors propagate to the caller.
    """
    write_term_lines(extract_terms(lines, lexicons), output)
    return read_term_lines(lines.sparkSession, output)
