"""DuckDB SQL reference implementations of the cleaning queries."""

from undertone.queries.shared_sql import (
    CLEANED_TERMS,
    FEED_COMMENTS,
    FEED_ROWS,
    FILE_LINES,
    LEMMATIZED_TERMS,
    STEMMED_TERMS,
    TOKENS,
)

_JOINED_TERMS = "coalesce(array_to_string(terms, ' '), '')"

READ_STOPWORDS = f"""
WITH {FEED_COMMENTS}, {TOKENS}
SELECT line AS word, count(id) AS occurrences
FROM (SELECT DISTINCT line FROM stopword_lines) LEFT JOIN tokens ON line = tokens.word GROUP BY line
"""

READ_DICTIONARY = f"""
WITH {FEED_COMMENTS}, {TOKENS}
SELECT root AS word, count(id) AS occurrences
FROM roots LEFT JOIN tokens ON root = tokens.word GROUP BY root
"""

TOKENIZE = f"WITH {FEED_COMMENTS}, {TOKENS} SELECT id AS comment_id, position, token FROM tokens"

STRIP_NON_LETTERS = rf"""
SELECT *, regexp_replace(token, '\PL', '', 'g') AS letters FROM ({TOKENIZE})
"""

FILTER_TERMS = rf"""
SELECT comment_id, position, lower(token) AS term
FROM ({TOKENIZE}) WHERE length(token) > 2 AND regexp_full_match(token, '\pL+')
"""

REMOVE_STOPWORDS = f"{TOKENIZE} WHERE token NOT IN (FROM stopword_lines)"

LEMMATIZE_TERMS = f"""
WITH {FEED_COMMENTS}, {TOKENS}
SELECT word, count(*) AS occurrences, lemma FROM tokens JOIN lemmas USING (word) GROUP BY ALL
"""

STEM_TERMS = f"""
WITH RECURSIVE {FEED_COMMENTS}, {STEMMED_TERMS}
SELECT word, root, root IN (FROM roots) AS in_dictionary FROM traced
"""

CLEAN_CORPUS = f"""
WITH RECURSIVE {FEED_ROWS}, {CLEANED_TERMS}
SELECT comment_id, label, {_JOINED_TERMS} AS clean_text, len(terms)::INT AS n_terms FROM cleaned
"""

_TERMS_BY_ROW = f"""
SELECT comment_id, label, {_JOINED_TERMS} AS terms, len(cleaned.terms)::INT AS n_terms FROM cleaned
"""
EXTRACT_STEMMED_TERMS = f"WITH RECURSIVE {FEED_ROWS}, {STEMMED_TERMS} {_TERMS_BY_ROW}"
EXTRACT_LEMMATIZED_TERMS = f"WITH {FEED_ROWS}, {LEMMATIZED_TERMS} {_TERMS_BY_ROW}"

EXTRACT_TERMS = f"""
SELECT comment_id, 'stemmed' AS extractor, terms FROM ({EXTRACT_STEMMED_TERMS})
UNION SELECT comment_id, 'lemmatized', terms FROM ({EXTRACT_LEMMATIZED_TERMS})
"""

CLEAN_COMMENT_FILES = f"""
WITH RECURSIVE {FILE_LINES}, {CLEANED_TERMS}
SELECT corpus, label, {_JOINED_TERMS} AS clean_text, count(*) AS n_lines FROM cleaned GROUP BY ALL
"""

CLEANING_FUNNEL = f"""
WITH RECURSIVE {FEED_COMMENTS}, {CLEANED_TERMS}
SELECT coalesce(label, 'unreviewed') AS label,
       count(DISTINCT id) AS n_comments,
       count(DISTINCT id) FILTER (len(terms) = 0) AS n_emptied,
       count(word) AS n_tokens,
       count(*) FILTER (lemma != word) AS n_lemmatized,
       count(*) FILTER (letters != lemma) AS n_stripped,
       count(*) FILTER (root != letters) AS n_stemmed,
       count(*) FILTER (NOT well_formed) AS n_rejected,
       count(*) FILTER (well_formed AND term IS NULL) AS n_stopwords,
       count(term) AS n_terms
FROM cleaned LEFT JOIN judged USING (id) GROUP BY 1
"""

DICTIONARY_GAPS = f"""
WITH RECURSIVE {FEED_COMMENTS}, {CLEANED_TERMS}
SELECT term, count(*) AS total_count, count(DISTINCT id) AS n_comments,
       count(DISTINCT word) AS n_forms, first(word ORDER BY uses DESC, word) AS top_form
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS uses
      FROM judged WHERE term IS NOT NULL AND term NOT IN (FROM roots))
GROUP BY term
"""
