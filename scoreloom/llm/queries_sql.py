"""DuckDB equivalents of the reports in ``queries`` that can be expressed in plain SQL."""

import string

from scoreloom.llm.texts import ALPHANUMERIC_WORD, WHITESPACE_DELIMITED_WORD

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_LOWERCASE_WORDS = f"regexp_extract_all({_LOWERCASE_TEXT}, '{ALPHANUMERIC_WORD}')"

# Every five hex digits (20 bits) map to four base32 digits.
_BASE32_DIGIT = "(('0x' || substr(sha1(payload), 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) % 32"
_SHA1_BASE32 = f"array_to_string(['{string.ascii_uppercase}234567'[1 + {_BASE32_DIGIT}] FOR i IN range(32)], '')"

ARCHIVED_PAGES = f"""
SELECT page_id, strlen(payload) AS payload_bytes, {_SHA1_BASE32} AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS original FROM pages)"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents) WINDOW same AS (PARTITION BY folded)"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_LOWERCASE_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_LOWERCASE_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
wanted AS (
    SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
        AS run
    FROM items WHERE size > 0),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM places),
runs AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS run
    FROM ahead, (SELECT DISTINCT size FROM wanted)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM runs JOIN wanted USING (run, size))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WHITESPACE_DELIMITED_WORD}') AS words FROM documents),
places AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
runs AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        AS run
    FROM places),
judged AS (
    SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats FROM runs),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

# Covers only the base-phrase columns of ``license_mentions``.
BASE_LICENSE_PHRASES = f"""
WITH docs AS (SELECT doc_id, {_LOWERCASE_WORDS} AS words FROM documents),
phrases(phrase, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'), (['apache', 'license', 'version', '2'], 'apache-2'),
        (['cc', 'by', 'nc'], 'cc-by-nc')),
places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM docs, phrases WHERE list_has_all(words, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id"""
