"""Build the TF-IDF matrix in long format or as sparse row vectors for MLlib."""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.defaults import MAX_TERMS
from undertone.functions.text import term_frequencies
from undertone.operators.corpus import drop_short_docs
from undertone.operators.vocabulary import build_vocabulary


@dataclass(frozen=True, eq=False)
class Vectorizer:
    """Converts ``terms`` to sparse vectors in the JVM, without a shuffle.

    ``vocabulary`` has the output schema of ``build_vocabulary`` and is sorted by ``term_id``.
    """

    spark: SparkSession
    vocabulary: pa.Table

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Vectorizer":
        """Create a vectorizer by collecting the vocabulary, which is bounded by ``max_terms``."""
        return cls(vocabulary.sparkSession, vocabulary.toArrow().sort_by("term_id"))

    def with_counts(self, df: DataFrame) -> DataFrame:
        """Add ``tf``, a sparse vector of vocabulary term counts."""
        return self._counter.transform(df)

    def with_weights(self, df: DataFrame) -> DataFrame:
        """Add ``tfidf``, a sparse vector of term counts scaled by IDF."""
        idf = self._columns["idf"].to_numpy()
        idf_scaler = ElementwiseProduct(
            scalingVec=idf, inputCol="tf", outputCol="tfidf"
        )
        return idf_scaler.transform(self.with_counts(df)).drop("tf")

    @property
    def _columns(self) -> pa.Table:
        """The vocabulary or, if empty, an unmatchable placeholder, as MLlib needs one feature."""
        placeholder = pa.table({"term": pa.nulls(1, pa.string()), "idf": [0.0]})
        return self.vocabulary if len(self.vocabulary) else placeholder

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # Send the terms as a single table; from_vocabulary would make one JVM call per term.
        jvm_spark = self.spark._jvm.org.apache.spark
        terms_jdf = self.spark.createDataFrame(self._columns.select(["term"]))._jdf
        terms = getattr(terms_jdf, "as")(jvm_spark.sql.Encoders.STRING()).collect()
        model = CountVectorizerModel(jvm_spark.ml.feature.CountVectorizerModel(terms))
        return model.setInputCol("terms").setOutputCol("tf")


@dataclass(frozen=True)
class DocumentTermMatrix:
    """A TF-IDF matrix with its row and column metadata.

    Attributes:
        documents: the id and label of every matrix row, including all-zero rows.
        vocabulary: one row per matrix column, with its IDF.
        entries: the document columns plus ``term_id``, ``term``, ``tf`` and ``weight``.
    """

    documents: DataFrame
    vocabulary: DataFrame
    entries: DataFrame


def compute_term_frequencies(df: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per distinct ``term``, with its count ``tf``."""
    return df.select(*df.drop("terms").columns, F.inline(term_frequencies("terms")))


def compute_tfidf_weights(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per in-vocabulary term, with ``tf`` and TF-IDF ``weight``.

    No shuffle is needed: terms are counted within each row and the bounded vocabulary is broadcast.
    """
    passthrough_cols = df.drop("terms").columns
    counts = compute_term_frequencies(df)
    counts_with_idf = counts.join(
        F.broadcast(vocabulary.select("term", "term_id", "idf")), "term"
    )
    return counts_with_idf.selectExpr(
        *passthrough_cols, "term_id", "term", "tf", "tf * idf AS weight"
    )


def build_tfidf_vectors(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``terms`` with ``tfidf``, a sparse vector for MLlib estimators."""
    return Vectorizer.of(vocabulary).with_weights(df).drop("terms")


def build_document_term_matrix(
    df: DataFrame, max_terms: int = MAX_TERMS
) -> DocumentTermMatrix:
    """Build the TF-IDF matrix from documents with at least two ``terms``."""
    documents = drop_short_docs(df)
    vocabulary = build_vocabulary(documents, max_terms)
    return DocumentTermMatrix(
        documents.drop("terms"),
        vocabulary,
        compute_tfidf_weights(documents, vocabulary),
    )
