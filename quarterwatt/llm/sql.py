"""DuckDB SQL equivalents of selected reports. These queries compare raw text where the operators compare hashes."""

REPEATED_PASSAGES = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS data FROM documents
), bytes AS (
    SELECT row_no, doc_id, place, data[place:place] AS byte,
           CASE WHEN place + 49 <= octet_length(data) THEN data[place:place + 49] END AS passage
    FROM (SELECT *, unnest(generate_series(1, octet_length(data))) AS place FROM texts)
), judged AS (
    SELECT row_no, place, byte,
           passage IS NOT NULL AND rank() OVER (PARTITION BY passage ORDER BY doc_id NULLS LAST) > 1 AS starts_repeat
    FROM bytes
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens FROM covered
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (row_no)
GROUP BY row_no, doc_id
"""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS MATERIALIZED (
    SELECT row_no, source, content, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS own_words,
           regexp_replace(lower(array_to_string(own_words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT row_no, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(own_words) > 0
), hosts AS (
    SELECT source, count(DISTINCT body) AS host_documents FROM texts GROUP BY source
), judged_lines AS (
    SELECT row_no, line, len(own_words) AS n_words,
           count(DISTINCT content) OVER (PARTITION BY lines.source, normalised)
               > greatest(3, host_documents / 100) AS is_boilerplate
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
), line_counts AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (is_boilerplate) AS removed_lines,
           sum(n_words) FILTER (is_boilerplate)::BIGINT AS removed_words
    FROM judged_lines
    GROUP BY row_no
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
), repeated_windows AS (
    SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY row_no, three) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS repeated
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS covered FROM repeated_windows)
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(removed_words, 0) <= n_words AS kept,
       coalesce(removed_lines, 0) AS n_removed_lines,
       coalesce(removed_words, 0) AS n_removed_words
FROM texts LEFT JOIN line_counts USING (row_no) LEFT JOIN repeats USING (row_no)
"""

BENCHMARK_LEAKS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS tokens
    FROM documents
), items AS (
    SELECT min(item_id) AS item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS tokens
    FROM benchmark
    GROUP BY tokens
), text_tokens AS (
    SELECT row_no, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts
), item_tokens AS (
    SELECT item_id, least(len(tokens), 11) AS needed, unnest(tokens) AS token,
           generate_subscripts(tokens, 1) AS item_place
    FROM items
    WHERE len(tokens) >= 7
), agreements AS (
    SELECT row_no, item_id
    FROM text_tokens JOIN item_tokens USING (token)
    QUALIFY lead(place, needed - 1) OVER (PARTITION BY row_no, item_id, place - item_place ORDER BY place) < place + 13
), leaks AS (
    SELECT row_no, list(DISTINCT item_id ORDER BY item_id) AS item_ids FROM agreements GROUP BY row_no
)
SELECT doc_id, leaks.item_ids IS NOT NULL AS contaminated,
       [item_id FOR item_id IN coalesce(leaks.item_ids, []) IF item_id IS NOT NULL] AS item_ids
FROM texts LEFT JOIN leaks USING (row_no)
"""
