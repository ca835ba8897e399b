"""DuckDB SQL reference implementations of the corpus queries."""

from undertone.queries.shared_sql import SPLIT_TEXT, TRAINING_DOCUMENTS

UNION_CORPORA = """
SELECT 'train' AS corpus, doc_id AS line_id, label, text FROM train_lines
UNION ALL SELECT 'test', query_id, label, text FROM test_lines
"""

SPLIT_TERMS = f"""
SELECT corpus, line_id, (generate_subscripts(terms, 1) - 1)::INT AS position, label,
       unnest(terms) AS term, corpus = 'test' OR len(terms) > 1 AS kept
FROM (SELECT *, {SPLIT_TEXT} AS terms FROM ({UNION_CORPORA}))
"""

DROP_SHORT_DOCS = f"""
WITH {TRAINING_DOCUMENTS} SELECT doc_id, label, len(terms)::INT AS n_terms FROM docs
"""

WRITE_TERM_LINES = rf"""
SELECT corpus, label, line AS text, count(*) AS n_lines
FROM (SELECT *, regexp_replace(rtrim(coalesce(text, ''), ' '), '[\r\n]', ' ', 'g') AS line
      FROM ({UNION_CORPORA}))
GROUP BY ALL
"""
