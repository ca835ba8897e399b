"""Shared fixtures for the tokenizer vocabulary files and the labelled corpus."""

import os

import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_rows
from tests.llm.made_up import generate_labelled_corpus, table


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Return synthetic documents (1/7 low quality, 1/8 toxic) and labels for all of them."""
    documents, labels = generate_labelled_corpus(900)
    return table(spark, documents), table(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )


@pytest.fixture(scope="session")
def labelled_sample(sample_dir):
    """Return the directory, texts and labels of a sample with enough labels for evaluation."""
    sf_dir = os.path.join(os.path.dirname(sample_dir), "sf0.01")
    texts = collect_rows(
        pq.read_table(f"{sf_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    labels = pq.read_table(f"{sf_dir}/labels.parquet")
    labels_by_column = {
        name: dict(collect_rows(labels.select(["doc_id", name])))
        for name in labels.column_names
    }
    return sf_dir, {doc_id: text or "" for doc_id, text in texts}, labels_by_column
