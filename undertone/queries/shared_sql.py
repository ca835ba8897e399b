"""Common table expressions shared by the other ``*_sql`` modules."""

# The raw feed and the deduplicated feed, each with an ``id`` column.
FEED_ROWS = (
    "texts AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM raw_comments)"
)
FEED_COMMENTS = "texts AS (SELECT DISTINCT comment_id AS id, * FROM raw_comments)"

# Split the comment files into one row per line, each with an ``id``.
FILE_LINES = r"""
pieces AS (
    SELECT *, regexp_split_to_array(
        regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '\r\n|\r|\n') AS parts
    FROM comment_files),
texts AS (
    SELECT [file_id, line_no] AS id, file_id, line_no, corpus, label, text
    FROM (SELECT file_id, corpus, label, len(parts) AS n, unnest(parts) AS text,
                 generate_subscripts(parts, 1) AS line_no FROM pieces)
    WHERE line_no < n OR text != '')
"""

# Tokenize ``texts``.
TOKENS = r"""
tokens AS (
    SELECT id, position, token, lower(token) AS word
    FROM (SELECT id, unnest(found) AS token, (generate_subscripts(found, 1) - 1)::INT AS position
          FROM (SELECT id, regexp_extract_all(
                    text, '[\p{L}\p{N}]+(?:[''-][\p{L}\p{N}]+)*') AS found FROM texts))),
lemmas AS (
    SELECT word, coalesce(lower(lemma), word) AS lemma
    FROM (SELECT DISTINCT word FROM tokens) LEFT JOIN lemma_forms ON form = word),
roots AS (SELECT DISTINCT split_part(line, ' ', 1) AS root FROM dictionary_lines)
"""

# Stem the ``letters`` column of ``unstemmed``.
STEMS = """
candidates(letters, form, last_stage, path) AS (
    SELECT DISTINCT letters, letters, NULL::INT, []::INT[] FROM unstemmed
    UNION ALL
    SELECT letters,
           CASE WHEN pattern[1] = '^' THEN replacement || form[length(pattern):]
                ELSE left(form, length(form) - length(pattern) + 1) || replacement END,
           stage, path || [stage, priority]
    FROM candidates JOIN affix_rules
      ON coalesce(stage > last_stage, true)
     AND (starts_with('^' || form, pattern) OR ends_with(form || '$', pattern))),
stems AS (
    SELECT letters, first(form ORDER BY len(path), path) AS stem
    FROM candidates WHERE form != '' AND form IN (FROM roots) GROUP BY letters),
traced AS (
    SELECT unstemmed.*, coalesce(stem, letters) AS root
    FROM unstemmed LEFT JOIN stems USING (letters))
"""

# Map each token to its ``term`` (null if filtered out), then collect the ``terms`` of each text.
KEPT_TERMS = r"""
judged AS (
    SELECT *, regexp_full_match(root, '\p{L}{3,}') AS well_formed,
           CASE WHEN well_formed AND root NOT IN (FROM stopword_lines) THEN root END AS term
    FROM tokens JOIN traced USING (word)),
cleaned AS (
    SELECT texts.*, coalesce(kept, []) AS terms
    FROM texts LEFT JOIN (
        SELECT id, list(term ORDER BY position) AS kept
        FROM judged WHERE term IS NOT NULL GROUP BY id) USING (id))
"""

CLEANED_TERMS = rf"""
{TOKENS},
unstemmed AS (SELECT *, regexp_replace(lemma, '\PL', '', 'g') AS letters FROM lemmas),
{STEMS}, {KEPT_TERMS}
"""
STEMMED_TERMS = f"""
{TOKENS}, unstemmed AS (SELECT word, word AS letters FROM lemmas), {STEMS}, {KEPT_TERMS}
"""
LEMMATIZED_TERMS = (
    f"{TOKENS}, traced AS (SELECT word, lemma AS root FROM lemmas), {KEPT_TERMS}"
)

# Split a cleaned ``text`` into terms.
SPLIT_TEXT = """
CASE WHEN regexp_full_match(text, ' +') THEN []
     ELSE string_split(rtrim(coalesce(text, ''), ' '), ' ') END
"""

TRAINING_DOCUMENTS = f"""
docs AS (SELECT doc_id, label, {SPLIT_TEXT} AS terms FROM train_lines WHERE len(terms) > 1)
"""

# Compute term statistics, the vocabulary and TF-IDF matrix entries from ``docs``.
MATRIX = """
counts AS (
    SELECT doc_id, label, term, count(*) AS tf
    FROM (SELECT doc_id, label, unnest(terms) AS term FROM docs) GROUP BY ALL),
term_totals AS (
    SELECT term, sum(tf)::BIGINT AS total_count, count(*) AS doc_freq,
           ln(((SELECT count(*) FROM docs) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term),
vocabulary AS (
    SELECT (row_number() OVER (ORDER BY total_count DESC, term) - 1)::INT AS term_id, *
    FROM term_totals QUALIFY term_id < 200000),
entries AS (
    SELECT doc_id, term_id, label, term, tf, tf * idf AS weight
    FROM counts JOIN vocabulary USING (term))
"""

TRAINING_MATRIX = f"{TRAINING_DOCUMENTS}, {MATRIX}"

# Upsert the updates into the training lines, keeping the latest record for each document.
UPDATED_LINES = """
updated AS (
    SELECT doc_id, label, text, update_id
    FROM (FROM train_lines UNION ALL BY NAME FROM train_updates)
    QUALIFY row_number() OVER (
        PARTITION BY doc_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)
"""
