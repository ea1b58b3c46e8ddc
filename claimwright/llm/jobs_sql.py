"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT item_id, unnest(list_transform(range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM items
), phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM split, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM phrases JOIN windows USING (phrase)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
