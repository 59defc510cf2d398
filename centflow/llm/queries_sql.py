"""DuckDB reference SQL for a subset of ``queries``, without hashing or batching optimisations."""

_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"

_TEXTS_AND_LINES_CTES = """
texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM texts)
)"""

QUALITY_VERDICTS = rf"""
WITH {_TEXTS_AND_LINES_CTES},
words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM texts)
),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS three
    FROM words WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
),
twins AS (SELECT *, count(three) OVER (PARTITION BY doc_id, three) > 1 AS has_twin FROM windows),
word_counts AS (
    SELECT doc_id, count(*) AS n_words, sum(length(word)) AS word_chars,
           count_if(repeated) AS n_repeat_words
    FROM (
        SELECT *, bool_or(has_twin) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)
                      AS repeated
        FROM twins
    ) GROUP BY doc_id
),
worded AS (
    SELECT doc_id, source, version, line, regexp_replace(line, '[\x20\x09-\x0D]', '', 'g') AS bare,
           regexp_replace(translate(bare, {_UPPER}, {_LOWER}), '[0-9]+', '0', 'g') AS key
    FROM lines JOIN (SELECT doc_id, source, sha256(text) AS version FROM texts) USING (doc_id)
    WHERE bare <> ''
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count_if(boilerplate) AS n_removed_lines,
           sum(if(boilerplate, length(bare), 0)) AS removed_chars
    FROM (
        SELECT *, count(DISTINCT version) OVER (PARTITION BY source, key)
                      > greatest(4, count(DISTINCT version) OVER (PARTITION BY source) / 100)
                      AS boilerplate
        FROM worded
    ) GROUP BY doc_id
),
measures AS (
    SELECT doc_id, coalesce(COLUMNS('^(n_|word_|removed_).*'), 0)::BIGINT AS '\0',
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS symbols
    FROM texts LEFT JOIN word_counts USING (doc_id) LEFT JOIN line_counts USING (doc_id)
)
SELECT doc_id, n_words, word_chars, symbols AS n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * removed_chars <= word_chars AS kept,
       2 * removed_chars > word_chars AS depleted, n_removed_lines, removed_chars
FROM measures
"""

EXACT_DUPLICATES = r"""
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, keep_id = doc_id AS kept,
       sha256(bare) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
"""

DUPLICATE_LINES = rf"""
WITH {_TEXTS_AND_LINES_CTES},
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        {_UPPER}, {_LOWER}) AS key
    FROM lines
),
holders AS (
    SELECT key, count(DISTINCT doc_id) AS holders, max(doc_id) AS owner FROM keyed GROUP BY key
),
judged AS (
    SELECT *, length(key) >= 20 AND holders >= 3 AND doc_id <> owner AS dropped
    FROM keyed JOIN holders USING (key)
)
SELECT doc_id, count(*) AS n_lines, count_if(dropped)::BIGINT AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
