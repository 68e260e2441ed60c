"""Brute-force reference implementations of the built-in reports in DuckDB SQL."""

_TOKENIZE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_TOKENIZE_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, words, least(len(words), 13) AS n FROM (SELECT *, {_TOKENIZE_WORDS_SQL} AS words FROM benchmark)),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM items WHERE n > 0),
doc_windows AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS place,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM docs, (SELECT DISTINCT n FROM items WHERE n > 0)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
    FROM doc_windows JOIN item_windows USING (passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

# The `license_findings` columns that are determined by the three base phrases.
BASE_LICENSE_POSITIONS = f"""
WITH docs AS (SELECT doc_id, {_TOKENIZE_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
        END AS family
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM docs LEFT JOIN (FROM places WHERE family IS NOT NULL) USING (doc_id) GROUP BY doc_id"""

# All `repeated_passages` columns except `repeat_level`.
WORDS_AFTER_PASSAGE_DEDUP = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS place,
        unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS passage
    FROM docs),
later AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM later),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""
