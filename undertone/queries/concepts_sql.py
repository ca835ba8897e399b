"""DuckDB SQL reference implementation of vector normalization."""

NORMALIZE_ROWS = """
WITH elements AS (
    SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS position,
           unnest(embedding)::DOUBLE AS x
    FROM embeddings),
norms AS (
    SELECT vec_id, sqrt(sum(x * x)) AS norm, bool_and(coalesce(isfinite(x), false)) AS finite
    FROM elements GROUP BY vec_id)
SELECT vec_id, position, CASE WHEN finite AND norm >= 0.000001 THEN x / norm END AS unit
FROM elements JOIN norms USING (vec_id)
"""
