"""Naive reference implementations of the queries, in DuckDB SQL over the same tables."""

import string

from undertone.llm.shingles import UNSPACED_SCRIPT_PATTERN

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), referring AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                       THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
                  END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM referring
"""

SPACED = rf"regexp_replace(lower(text), '{UNSPACED_SCRIPT_PATTERN}', ' \0 ', 'g')"
WORDS = rf"regexp_extract_all({SPACED}, '[\pL\pM\pN]+')"
SHINGLES = "list_distinct([array_to_string(w[n + 1 : n + k], ' ') FOR n IN range(len(w) - k + 1)])"
BENCHMARK_LEAKS = f"""
    WITH items AS (
        SELECT item_id, text, {WORDS} AS w, least(len(w), 5) AS k
        FROM (SELECT DISTINCT item_id, text FROM benchmark) WHERE len(w) > 0
    ), sought AS (
        SELECT item_id, text, len(every) AS item_shingles, unnest(every) AS shingle
        FROM (SELECT *, {SHINGLES} AS every FROM items)
    ), held AS (
        SELECT doc_id, unnest({SHINGLES}) AS shingle
        FROM (SELECT doc_id, {WORDS} AS w FROM documents), (SELECT DISTINCT k FROM items)
    )
    SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles,
           count(*) / item_shingles AS containment
    FROM held JOIN sought USING (shingle)
    GROUP BY doc_id, item_id, text, item_shingles HAVING containment >= 0.8
"""

DEDUPLICATED_TEXTS = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
        FROM split
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
        FROM placed
    ), judged AS (
        SELECT *, place + 50 <= size AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats
        FROM windows
    ), covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) goes
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) kept_sha256
    FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

LETTER_RUNS = f"""
    SELECT doc_id, translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS word
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
"""
# Continuation of a WITH RECURSIVE statement that must first define an `occurrences` CTE.
SPELLING_GROUPS = """
    words AS (
        SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6
        GROUP BY word HAVING n >= 5
    ), blanked AS (
        SELECT word, n, left(word, place) || '_' || substr(word, place + 1 + skip) AS pattern
        FROM (SELECT *, unnest(range(length(word) + 1)) AS place FROM words), range(2) AS t(skip)
    ), near AS (
        SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
        FROM blanked a JOIN blanked b ON a.pattern = b.pattern AND a.word <> b.word
    ), formed AS (
        SELECT word, n, count(other) AS n_near,
               first(other ORDER BY other_n DESC, other) FILTER (other_n >= 5 * n) AS form,
               max(other_n) FILTER (other_n >= 5 * n) AS form_n
        FROM words LEFT JOIN near USING (word) GROUP BY word, n
    ), rooted AS (
        SELECT word, word AS root FROM formed WHERE form IS NULL
        UNION ALL SELECT formed.word, root FROM formed JOIN rooted ON form = rooted.word
    )
    SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""
SPELLING_VARIANTS = f"WITH RECURSIVE occurrences AS ({LETTER_RUNS}), {SPELLING_GROUPS}"
