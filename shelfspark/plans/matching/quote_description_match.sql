WITH lines AS (
    SELECT line_id, {distinct_words: description} AS words FROM {quoted_items} WHERE item_pk IS NULL
), catalogue AS (
    SELECT upc_raw, {distinct_words: brand || ' ' || name} AS words FROM {barcode_rows}
), scored AS (
    SELECT line_id, upc_raw, count(*) / (l.n_words + c.n_words - count(*)) AS similarity
    FROM (SELECT line_id, len(words) AS n_words, unnest(words) AS word FROM lines) l
    JOIN (SELECT upc_raw, len(words) AS n_words, unnest(words) AS word FROM catalogue) c
        USING (word)
    GROUP BY line_id, upc_raw, l.n_words, c.n_words
    HAVING similarity >= 0.5
)
SELECT line_id, upc_raw, similarity
FROM lines LEFT JOIN scored USING (line_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY similarity DESC, upc_raw) = 1
