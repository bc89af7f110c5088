"""DuckDB SQL reference implementations of three corpus jobs. Tests compare job output against these queries."""

from tallycart.llm.quality import STOP_WORDS

URL_VERDICTS = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
    SELECT row_number() OVER () AS place, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(r.host || r.path) DESC) = 1
"""

QUALITY_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), tokens AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), windows AS (
    SELECT place, start, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM tokens WINDOW along AS (PARTITION BY place ORDER BY start)
), repeats AS (
    SELECT place, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY place, phrase) > 1), range(3) steps(step)
    GROUP BY place
), stops AS (
    SELECT place, count(*) AS n_stop_words FROM tokens
    WHERE word IN (SELECT unnest([w, upper(w[1]) || w[2:], upper(w)]) FROM unnest({sorted(STOP_WORDS)}) listed(w))
    GROUP BY place
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_stop_words, 0) AS n_stop_words
    FROM texts LEFT JOIN repeats USING (place) LEFT JOIN stops USING (place)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 50 * n_stop_words < n_words THEN 'stop_words' END,
        CASE WHEN 2 * n_capitals > word_chars THEN 'shouting' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN n_words < 3 * n_lines THEN 'short_lines' END) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM judged
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), tokens AS (
    SELECT place, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM tokens WINDOW ahead AS (PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) IS DISTINCT FROM doc_id AS is_repeat
    FROM windows
), kept AS (
    SELECT place, count(*) AS n_kept, string_agg(word, ' ' ORDER BY start) AS kept_text
    FROM (FROM judged QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY place ORDER BY start ROWS 12 PRECEDING))
    GROUP BY place
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (place)
"""
