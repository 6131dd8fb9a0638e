WITH proven AS (
    SELECT item_pk, item_cpk,
           count(DISTINCT store_id) FILTER {sold_recently: last_sold_at} AS n_selling_stores,
           max(last_sold_at::DATE) AS last_sold,
           min(retail) FILTER (retail > 0) AS min_retail,
           max(retail) FILTER (retail > 0) AS max_retail
    FROM inventory
    GROUP BY ALL
    HAVING n_selling_stores >= 3 AND bool_or(discontinued) IS NOT TRUE
)
SELECT item_pk, item_cpk, store_id, n_selling_stores, last_sold, min_retail, max_retail
FROM (SELECT *, unnest([12, 9, 6])::BIGINT AS store_id FROM proven)
ANTI JOIN inventory USING (item_pk, item_cpk, store_id)
