"""DuckDB reference queries that independently verify the SQL-expressible parts of corpus queries."""

from __future__ import annotations

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
# DuckDB has no built-in CRC-32, so compute it bit by bit with the standard polynomial.
_CRC32_OF_ID = f"""xor({0xFFFFFFFF}, list_reduce(
    flatten([[(ord(digit) >> n) & 1 FOR n IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, {0xEDB88320} * (xor(crc, bit) & 1)),
    {0xFFFFFFFF}
))"""

SOURCE_SIZES_SQL = f"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents)
"""

TEXT_COUNTS_SQL = rf"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')]
               AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM parsed
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parsed
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY 1) USING (doc_id)
"""

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS whole
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.whole, c.whole)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

URL_RULE_MATCHES_SQL = f"""
WITH rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT parts.*, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

UNIGRAM_SCORES_SQL = f"""
WITH folds AS (
    SELECT *, {_CRC32_OF_ID} % 7 = 2 AS held_out FROM documents
), tokens AS (
    SELECT doc_id, held_out,
           unnest([translate(word, {_LOWERCASE_TRANSLATE_ARGS}) FOR word IN {_WORDS_SQL}] || ['']) AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
