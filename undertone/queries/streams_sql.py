"""DuckDB SQL batch queries that reproduce the final results of streaming jobs."""

from undertone.queries.shared_sql import (
    CLEANED_TERMS,
    FEED_COMMENTS,
    MATRIX,
    TRAINING_MATRIX,
    UPDATED_LINES,
)

STREAM_CLEAN_COMMENTS = f"""
WITH RECURSIVE {FEED_COMMENTS}, {CLEANED_TERMS}
SELECT comment_id, label, coalesce(array_to_string(terms, ' '), '') AS clean_text FROM cleaned
"""

STREAM_TERM_STATISTICS = f"""
WITH RECURSIVE {FEED_COMMENTS}, {CLEANED_TERMS},
docs AS (SELECT id AS doc_id, label, terms FROM cleaned WHERE len(terms) > 1),
{MATRIX}
SELECT * FROM term_totals
"""

STREAM_VOCABULARY_DRIFT = f"""
WITH RECURSIVE {FEED_COMMENTS}, {CLEANED_TERMS}, {TRAINING_MATRIX},
dated AS (
    SELECT make_timestamp(epoch_us(posted_at))::DATE AS day, terms
    FROM cleaned WHERE posted_at IS NOT NULL),
outside AS (
    SELECT *, min(day) OVER (PARTITION BY term) AS first_day
    FROM (SELECT day, unnest(terms) AS term FROM dated) ANTI JOIN vocabulary USING (term)),
novelty AS (
    SELECT day, count(*) AS occurrences, count(DISTINCT term) FILTER (day = first_day) AS debuts
    FROM outside GROUP BY day)
SELECT day, n_comments, n_terms, coalesce(occurrences, 0) AS n_unknown,
       n_unknown / nullif(n_terms, 0) AS unknown_share, coalesce(debuts, 0) AS n_first_seen
FROM (SELECT day, count(*) AS n_comments, sum(len(terms))::BIGINT AS n_terms
      FROM dated GROUP BY day)
LEFT JOIN novelty USING (day)
"""

STREAM_UPSERT_CORPUS = f"WITH {UPDATED_LINES} SELECT * FROM updated"
