"""DuckDB reference queries that compute the expected results of some corpus jobs for the tests."""

NEAREST_EMBEDDINGS = """
WITH signs AS (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)) AS bits
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbour_id,
        len(list_filter(list_zip(q.bits, r.bits), lambda p: coalesce(p[1], false) != coalesce(p[2], false))) AS distance
    FROM signs q, signs r WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
    neighbour_id, distance::INT AS distance
FROM distances QUALIFY rank <= 10
"""

QUALITY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY start)
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) s(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, digest, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(body) AS digest, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE len(words) > 0
), judged AS (
    SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, normalised)
        > greatest(4, least(200, 0.005 * count(DISTINCT digest) OVER (PARTITION BY source))) AS removed
    FROM lines
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (removed) AS n_removed_lines,
        sum(len(words)) FILTER (removed) AS n_removed_words
    FROM judged GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * n_removed_words <= n_words AS kept, n_removed_lines, n_removed_words
FROM measured
"""
