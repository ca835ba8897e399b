"""DuckDB SQL equivalent of the vocabulary refresh, computed as a full rebuild."""

from undertone.queries.matrix_sql import BUILD_VOCABULARY
from undertone.queries.shared_sql import MATRIX, SPLIT_TEXT, UPDATED_LINES

REFRESH_VOCABULARY = f"""
SELECT rebuilt.*, earlier.term_id AS previous_term_id
FROM (
    WITH {UPDATED_LINES},
    docs AS (SELECT doc_id, label, {SPLIT_TEXT} AS terms FROM updated WHERE len(terms) > 1),
    {MATRIX}
    SELECT * FROM vocabulary) AS rebuilt
LEFT JOIN ({BUILD_VOCABULARY}) AS earlier USING (term)
"""
