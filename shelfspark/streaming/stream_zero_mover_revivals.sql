WITH dormant AS (
    SELECT item_pk, item_cpk, max(last_sold_at::DATE) AS last_sold_before
    FROM inventory
    GROUP BY ALL
    HAVING NOT {sold_recently: last_sold_before}
)
SELECT item_pk, item_cpk, last_sold_before, min(last_sold_at) AS first_sale_at,
       first(store_id ORDER BY last_sold_at, store_id) AS first_store_id,
       max(last_sold_at) AS latest_sale_at, count(DISTINCT store_id) AS n_stores
FROM dormant JOIN inventory_changes USING (item_pk, item_cpk)
WHERE NOT deleted AND last_sold_at::DATE > DATE '2024-01-31'
GROUP BY ALL
