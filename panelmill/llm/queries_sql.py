"""DuckDB reference queries for the corpus queries, covering the output columns that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DEDUP = f"""
WITH lowered AS (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY content)
"""

JACCARD_CLASSES = f"""
WITH RECURSIVE parsed AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 5], ' ')
                                  FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM parsed),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM sets
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other_id) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

QUALITY_BASE_COUNTS = f"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parsed),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
twice AS (SELECT * FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM twice, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parsed LEFT JOIN repeats USING (doc_id)
"""

# DuckDB has no CRC-32, so this query requires a ``folds`` table with the ``held_out`` flag for each ``doc_id``.
UNIGRAM_BASE_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

LICENSE_BASE_PLACES = rf"""
WITH parsed AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parsed),
onward AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM placed),
phrases(phrase, label) AS (
    VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
           ('mit license ', 'mit')),
places AS (SELECT doc_id, place, label FROM onward JOIN phrases ON starts_with(ahead, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM parsed LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""
