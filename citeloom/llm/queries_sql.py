"""Brute-force DuckDB SQL implementations of decontamination and passage deduplication that enumerate every window."""

BENCHMARK_CONTAMINATION = r"""
WITH split AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
windows AS MATERIALIZED (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda i: array_to_string(words[i:i + width - 1], ' '))) AS spelled
    FROM split, widths WHERE NOT is_item OR width = least(len(words), 10)),
hits AS (
    SELECT own.id, item.id AS item_id, unnest(range(own.first, own.first + own.width)) AS place
    FROM windows own JOIN windows item USING (spelled) WHERE item.is_item AND NOT own.is_item),
summary AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, summary.id IS NOT NULL AS contaminated
FROM split LEFT JOIN summary USING (id) WHERE NOT is_item"""

PASSAGE_DEDUP = r"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place, len(parts) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS spelled
    FROM words),
judged AS (SELECT *, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY spelled) AS seen FROM windows),
covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
