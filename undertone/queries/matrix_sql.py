"""DuckDB SQL equivalents of the vocabulary and matrix queries."""

from undertone.queries.shared_sql import (
    FEED_COMMENTS,
    LEMMATIZED_TERMS,
    MATRIX,
    SPLIT_TEXT,
    TRAINING_MATRIX,
)

BUILD_VOCABULARY = f"WITH {TRAINING_MATRIX} SELECT * FROM vocabulary"
FIT_IDF = f"WITH {TRAINING_MATRIX} SELECT term, doc_freq, idf FROM term_totals"
TERM_COUNTS = f"WITH {TRAINING_MATRIX} SELECT doc_id, term_id, tf FROM entries"
TFIDF_WEIGHTS = f"WITH {TRAINING_MATRIX} SELECT doc_id, term_id, weight FROM entries"
DOCUMENT_TERM_MATRIX = f"WITH {TRAINING_MATRIX} SELECT * FROM entries"

RAW_DOCUMENT_TERM_MATRIX = f"""
WITH {FEED_COMMENTS}, {LEMMATIZED_TERMS},
docs AS (SELECT id AS doc_id, label, terms FROM cleaned WHERE len(terms) > 1),
{MATRIX}
SELECT doc_id AS comment_id, term_id, label, term, tf, weight FROM entries
"""

QUERY_VECTORS = f"""
WITH {TRAINING_MATRIX}
SELECT query_id, term_id, term, count(*) AS tf, count(*) * idf AS weight
FROM (SELECT query_id, unnest({SPLIT_TEXT}) AS term FROM test_lines) JOIN vocabulary USING (term)
GROUP BY query_id, term_id, term, idf
"""

DOC_KEYWORDS = f"""
WITH {TRAINING_MATRIX}
SELECT doc_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 6) DESC, term_id)::INT AS rank,
       term, weight
FROM entries QUALIFY rank <= 5
"""

_CLASS_SIZES = """
sizes AS (
    SELECT count(*) FILTER (label = 'sara') AS positives,
           count(*) FILTER (label != 'sara') AS negatives
    FROM docs)
"""

CLASS_DISTINCTIVE_TERMS = f"""
WITH {TRAINING_MATRIX}, {_CLASS_SIZES},
holders AS (
    SELECT term, count(*) FILTER (label = 'sara') AS a, count(*) FILTER (label != 'sara') AS b
    FROM entries GROUP BY term),
cells AS (
    SELECT *, (SELECT positives FROM sizes) - a AS c, (SELECT negatives FROM sizes) - b AS d
    FROM holders)
SELECT term, a AS positive_docs, b AS negative_docs,
       (a + b + c + d) * pow(a * d - b * c, 2)
           / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square,
       CASE WHEN a * d > b * c THEN 'sara' WHEN a * d < b * c THEN 'normal' END AS leans_to
FROM cells
"""

KEYWORD_SEARCH = f"""
WITH {TRAINING_MATRIX},
scores AS (
    SELECT request_id, doc_id, label, count(DISTINCT term)::INT AS n_matched,
           sum(weight * idf) AS score
    FROM (SELECT request_id, unnest({SPLIT_TEXT}) AS term FROM search_requests WHERE kind = 'query')
    JOIN vocabulary USING (term) JOIN entries USING (term)
    GROUP BY request_id, doc_id, label)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY round(score, 6) DESC, doc_id DESC)::INT AS rank,
       doc_id, label, n_matched, score
FROM scores QUALIFY rank <= 10
"""

NAIVE_BAYES_CLASSIFIER = f"""
WITH {TRAINING_MATRIX}, {_CLASS_SIZES},
smoothed AS (
    SELECT term, sum(if(label = 'sara', tf, 0)) + 1 AS p, sum(if(label = 'sara', 0, tf)) + 1 AS q
    FROM entries GROUP BY term),
ratios AS (SELECT term, ln(p / sum(p) OVER ()) - ln(q / sum(q) OVER ()) AS ratio FROM smoothed),
sums AS (
    SELECT query_id, sum(ratio) AS total
    FROM (SELECT query_id, unnest({SPLIT_TEXT}) AS term FROM test_lines) JOIN ratios USING (term)
    GROUP BY query_id),
odds AS (
    SELECT query_id, label,
           (SELECT ln((positives + 1) / (negatives + 1)) FROM sizes)
               + coalesce(total, 0) AS log_odds
    FROM test_lines LEFT JOIN sums USING (query_id))
SELECT *, if(round(log_odds, 6) > 0, 'sara', 'normal') AS predicted_label FROM odds
"""
