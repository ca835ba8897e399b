"""Sentence splitting, part-of-speech tagging and context-aware lemmatization.

A tagging lexicon lists each word form's candidate analyses (*readings*) and the transition weights
between word classes. Viterbi decoding picks the readings that maximize each sentence's sum of
emission and transition weights.

Readings and roots are computed once per distinct word. Frequent words are broadcast, and rare words
are joined to the texts that contain them. Each text is therefore tagged as a single row and
exploded into tokens only in the output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from undertone.functions.text import TOKEN_PATTERN, null_to_empty
from undertone.kernels.viterbi import viterbi_decode
from undertone.operators.cleaning import (
    CleaningRecipe,
    count_words,
    explode_words,
    with_cleaning_steps,
)
from undertone.operators.joins import broadcast_if_small, split_hot_and_cold
from undertone.sources.lexicons import Lexicons
from undertone.sources.workspace import materialize

TOKEN_SCHEMA = (
    "position int, sentence_no int, token string, word_class string, lemma string"
)
SENTENCE_END_PATTERN = r"[.!?]\p{IsWhite_Space}"
# Produces the fallback lemma for readings that have none.
ROOT_RECIPE = CleaningRecipe("roots", lemmatize=True, stem=True)


def annotate(
    df: DataFrame, lexicons: Lexicons, readings: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Explode ``text`` into one row per ``token``, with its ``word_class`` and ``lemma``.

    ``position`` and ``sentence_no`` are zero-based within a text, which the other columns identify.
    An out-of-vocabulary word is tagged as a number if it has no letters, as a particle if it is a
    stop word, and otherwise as a noun or a verb.

    Args:
        df: the texts to annotate.
        lexicons: used to lemmatize and stem words whose reading has no lemma.
        readings: ``form``, ``word_class``, ``lemma`` and ``weight``.
        transitions: ``previous_class``, ``next_class`` and ``weight``; missing pairs default to 0.
            Collected to the driver, as there is at most one row per pair of word classes.
    """
    id_cols = df.drop("text").columns
    transition_rows = transitions.select(
        "previous_class", "next_class", "weight"
    ).collect()
    weights = {
        (previous, following): weight for previous, following, weight in transition_rows
    }

    roots = with_cleaning_steps(
        count_words(df).filter("word != ''"), lexicons, ROOT_RECIPE
    )
    words = _with_readings(
        roots.select("word", "occurrences", "root"), lexicons, readings
    )
    readings_sql = "transform(readings, r -> struct(r.word_class, r.weight, nvl(r.lemma, root) AS lemma))"
    vocab = materialize(
        words.selectExpr("word", "occurrences", f"{readings_sql} AS readings")
    )
    frequent, rare = split_hot_and_cold(vocab, "occurrences")
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        frequent.toArrow().combine_chunks()
    )

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch["words"].flatten()):
                yield _tag_tokens(batch, id_cols, broadcast_vocab.value, weights)

    texts = df if rare is None else _with_rare_words(df, frequent, rare)
    sentences = texts.withColumn("sentences", _tokenize_sentences("text")).drop("text")
    tokenized = sentences.withColumn(
        "words", F.transform(F.flatten("sentences"), F.lower)
    )
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(TOKEN_SCHEMA)])
    return tokenized.mapInArrow(tag_batches, schema.toNullable())


def _tokenize_sentences(text_col: str) -> Column:
    """Split text into one token array per sentence, dropping sentences with no tokens."""
    tokenized = F.transform(
        F.split(null_to_empty(text_col), SENTENCE_END_PATTERN),
        lambda sentence: F.regexp_extract_all(sentence, F.lit(TOKEN_PATTERN), 0),
    )
    return F.filter(tokenized, lambda tokens: F.size(tokens) > 0)


def _with_rare_words(df: DataFrame, frequent: DataFrame, rare: DataFrame) -> DataFrame:
    """Add ``rare_words``: each ``word`` of the text not in ``frequent``, with its ``readings``."""
    keyed = df.withColumn("text_key", F.struct(*df.drop("text").columns or ["text"]))
    words = explode_words(keyed.select("text_key", "text"))
    rare_matches = words.join(
        F.broadcast(frequent.select("word")), "word", "left_anti"
    ).join(rare.hint("merge"), "word")
    rare_words_agg = F.expr("collect_set(struct(word, readings)) AS rare_words")
    per_text = rare_matches.groupBy("text_key").agg(rare_words_agg).hint("merge")
    return keyed.join(per_text, "text_key", "left").drop("text_key")


def _tag_tokens(
    texts: pa.RecordBatch,
    id_cols: list[str],
    vocab: pa.Table,
    weights: dict[tuple[str, str], int],
) -> pa.RecordBatch:
    """Return one row per token in ``sentences``, tagged with its best reading from ``vocab``."""
    if "rare_words" in texts.column_names:
        rare = pa.Table.from_struct_array(texts["rare_words"].flatten())
        vocab = pa.concat_tables([vocab, rare], promote_options="permissive")
    words = texts["words"].flatten()
    sentences = texts["sentences"].flatten()
    candidates = vocab["readings"].take(
        pc.index_in(words, vocab["word"].combine_chunks())
    )
    candidates = candidates.combine_chunks()
    class_names, emissions, lemmas = candidates.flatten().flatten()
    encoded = class_names.dictionary_encode()
    classes = encoded.dictionary.to_pylist()
    transitions = np.array([[weights.get((a, b), 0) for b in classes] for a in classes])
    columns = (
        encoded.indices,
        emissions,
        candidates.value_lengths(),
        sentences.value_lengths(),
    )
    *readings, n_readings, n_tokens = (column.to_numpy() for column in columns)
    best_idx = _starts(n_readings) + viterbi_decode(
        *readings, n_readings, n_tokens, transitions
    )

    text_idx = np.repeat(
        np.arange(len(texts)), texts["words"].value_lengths().to_numpy()
    )
    tokens = {
        "position": _positions(texts["words"]),
        "sentence_no": np.repeat(_positions(texts["sentences"]), n_tokens),
        "token": sentences.flatten(),
        "word_class": class_names.take(best_idx),
        "lemma": lemmas.take(best_idx),
    }
    return pa.record_batch(
        {name: texts[name].take(text_idx) for name in id_cols} | tokens
    )


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _positions(lists: pa.Array) -> np.ndarray:
    """Return the zero-based index of each element within its list."""
    sizes = lists.value_lengths().to_numpy()
    return (np.arange(sizes.sum()) - np.repeat(_starts(sizes), sizes)).astype(np.int32)


def _with_readings(
    words: DataFrame, lexicons: Lexicons, readings: DataFrame
) -> DataFrame:
    """Add the ``readings`` of each ``word``, sorted by class."""
    readings_by_word = readings.groupBy(F.col("form").alias("word")).agg(
        F.expr("sort_array(collect_set(struct(word_class, weight, lemma))) AS listed")
    )
    stopwords = lexicons.stopwords.selectExpr("word", "true AS is_stopword")
    joined = words.join(broadcast_if_small(readings_by_word), "word", "left")
    return joined.join(broadcast_if_small(stopwords), "word", "left").selectExpr(
        *words.columns,
        r"""
        coalesce(
            listed,
            transform(
                CASE WHEN word NOT RLIKE r'\p{L}' THEN array('number')
                     WHEN is_stopword THEN array('particle')
                     ELSE array('noun', 'verb') END,
                word_class -> struct(word_class, 0 AS weight, string(NULL) AS lemma))
        ) AS readings
        """,
    )
