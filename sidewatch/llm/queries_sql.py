"""DuckDB reference SQL for the corpus query columns that have an exact specification.

The SQL follows the specifications directly, is not optimised, and shares no code with the operators.
"""

import string

_TEXT_SQL = "coalesce(text, '')"


def _lower_ascii(text_expr: str) -> str:
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _split_words_sql(text_expr: str, word_pattern: str = r"[^\x20\x09-\x0D]+") -> str:
    return f"SELECT doc_id, {text_expr} AS text, regexp_extract_all({text_expr}, '{word_pattern}') AS words FROM documents"


def _word_windows_sql(length: int) -> str:
    """Build SQL for each word in ``split``, its position and the n-gram starting there (null if incomplete)."""
    return f"""
        SELECT *, if(count(*) OVER ahead = {length}, string_agg(word, ' ') OVER ahead, NULL) AS passage
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)"""


_LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LICENSE_NAMES_SQL = f"""
    WITH split AS ({_split_words_sql(_lower_ascii(_TEXT_SQL), _LICENSE_WORD_PATTERN)}),
    named AS (
        SELECT doc_id, place, label FROM ({_word_windows_sql(2)} UNION ALL {_word_windows_sql(3)})
        JOIN (VALUES ('mit license', 'mit'), ('apache license', 'apache'), ('general public license', 'gpl'))
            AS phrases(passage, label) USING (passage))
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
        max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN named USING (doc_id) GROUP BY ALL"""

MATCHING_URL_RULES_SQL = f"""
    WITH parsed AS (
        SELECT page_id, {_lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages),
    rules(site, start) AS (VALUES
        ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/'))
    SELECT page_id, host, path, max_by(site || start, length(site || start)) AS rule
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    GROUP BY ALL"""

QUALITY_COUNTS_SQL = rf"""
    WITH split AS ({_split_words_sql(_TEXT_SQL)}),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM (FROM ({_word_windows_sql(5)}) QUALIFY count(passage) OVER (PARTITION BY doc_id, passage) > 1),
            range(5) AS steps(step)
        GROUP BY ALL),
    lined AS (
        SELECT *, [l for l in string_split(text, chr(10)) if regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
        FROM split)
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM lined LEFT JOIN repeats USING (doc_id)"""

PASSAGE_REMOVALS_SQL = f"""
    WITH split AS ({_split_words_sql(_TEXT_SQL)}),
    judged AS (
        SELECT *, count(passage) OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS seen
        FROM ({_word_windows_sql(20)})),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
        FROM (FROM judged
            QUALIFY NOT bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING))
        GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
        sha256(coalesce(rest, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""

NEAR_DUPLICATE_CLUSTERS_SQL = f"""
    WITH RECURSIVE split AS ({_split_words_sql(_lower_ascii(_TEXT_SQL))}),
    shingles AS MATERIALIZED (
        SELECT doc_id, passage FROM ({_word_windows_sql(5)}) WHERE passage IS NOT NULL
        UNION SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) BETWEEN 1 AND 4),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(passage) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b ON a.passage = b.passage AND a.doc_id <> b.doc_id GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
    reached(doc_id, one) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, n AS n_shingles, min(one) AS component_id,
        (SELECT count(*) FROM links WHERE links.one = doc_id) AS n_links
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""
