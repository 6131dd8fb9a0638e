WITH described AS (
    SELECT item_pk, item_cpk, lower(trim(brand, ' ')) AS maker, {distinct_words: name} AS words
    FROM inventory
    QUALIFY row_number() OVER (
        PARTITION BY item_pk, item_cpk
        ORDER BY store_id, upc NULLS FIRST, brand NULLS FIRST, name NULLS FIRST
    ) = 1
), worded AS (
    SELECT item_pk, item_cpk, maker, len(words) AS n_words, unnest(words) AS word
    FROM described
    WHERE maker <> ''
)
SELECT a.item_pk AS a_item_pk, a.item_cpk AS a_item_cpk,
       b.item_pk AS b_item_pk, b.item_cpk AS b_item_cpk,
       count(*) / (a.n_words + b.n_words - count(*)) AS similarity
FROM worded a JOIN worded b USING (maker, word)
WHERE (a.item_pk, a.item_cpk) < (b.item_pk, b.item_cpk)
GROUP BY a.item_pk, a.item_cpk, b.item_pk, b.item_cpk, a.n_words, b.n_words
HAVING similarity >= 0.75
