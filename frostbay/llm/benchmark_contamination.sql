WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(regexp_replace(text,
        '[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}'
            || '\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]',
        ' \0 ', 'g')), '[\p{L}\p{M}\p{N}]+') AS terms
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(terms), 5) AS width FROM worded WHERE is_item AND len(terms) > 0
), shingled AS (
    SELECT DISTINCT is_item, id, unnest(list_transform(
        generate_series(1, len(terms) - width + 1),
        lambda first: array_to_string(terms[first : first + width - 1], ' '))) AS shingle
    FROM worded JOIN widths ON NOT is_item OR width = least(len(terms), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingled WHERE is_item
), contained AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingled JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(max(share), 0) AS containment,
       first(item_id ORDER BY share DESC, item_id) AS item_id
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
