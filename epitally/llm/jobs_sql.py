"""Brute-force DuckDB reference queries for the exact corpus jobs. They share no logic with the operators."""


def _words(table: str, key: str, pattern: str, fold_case: bool) -> str:
    text = "coalesce(text, '')"
    if fold_case:
        text = f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return (
        f"SELECT {key}, regexp_extract_all({text}, '{pattern}') AS words FROM {table}"
    )


def _word_windows_sql(table: str, key: str, length: str) -> str:
    return f"""
        SELECT {key}, {length} AS length, unnest(range(1, len(words) - {length} + 2)) AS start,
               unnest([array_to_string(words[i : i + {length} - 1], ' ') FOR i IN range(1, len(words) - {length} + 2)])
                   AS phrase
        FROM {table} WHERE len(words) > 0"""


_SPACED = r"[^\x20\x09-\x0D]+"
_UNPUNCTUATED = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS ({_words("documents", "doc_id", _UNPUNCTUATED, True)}),
items AS ({_words("benchmark", "item_id", _UNPUNCTUATED, True)}),
wanted AS ({_word_windows_sql("items", "item_id", "least(len(words), 13)")}),
sized AS (SELECT * FROM docs, (SELECT DISTINCT length AS n FROM wanted)),
found AS (SELECT * FROM ({_word_windows_sql("sized", "doc_id", "n")}) JOIN wanted USING (phrase, length)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + length)) AS word FROM found) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS ({_words("documents", "doc_id", _SPACED, True)}),
shingles AS (SELECT DISTINCT doc_id, phrase FROM ({_word_windows_sql("docs", "doc_id", "least(len(words), 4)")})),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (phrase)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH docs AS ({_words("documents", "doc_id", _SPACED, False)}),
repeats AS (SELECT * FROM ({_word_windows_sql("docs", "doc_id", "13")}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT doc_id, unnest(range(start, start + length)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
