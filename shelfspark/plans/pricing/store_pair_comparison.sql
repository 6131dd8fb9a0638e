WITH listing AS {listings}, sizes AS (
    SELECT store_id, count(item_pk) AS n FROM stores LEFT JOIN listing USING (store_id) GROUP BY ALL
), shared AS (
    SELECT a.store_id AS store_a, b.store_id AS store_b, a.retail AS retail_a, b.retail AS retail_b,
           CASE WHEN a.retail > 0 AND b.retail > 0 THEN b.retail / a.retail END AS ratio
    FROM listing a JOIN listing b USING (item_pk, item_cpk)
)
SELECT a.store_id AS store_a, b.store_id AS store_b, count(s.store_a) AS n_common,
       a.n - n_common AS n_only_a, b.n - n_common AS n_only_b,
       n_common / nullif(n_common + n_only_a + n_only_b, 0) AS overlap, count(ratio) AS n_priced,
       count(ratio) FILTER (retail_a = retail_b) AS n_same_price, geomean(ratio) AS price_index
FROM sizes a
JOIN sizes b ON a.store_id < b.store_id
LEFT JOIN shared s ON s.store_a = a.store_id AND s.store_b = b.store_id
GROUP BY a.store_id, b.store_id, a.n, b.n
