WITH holders AS (
    SELECT coalesce(upc, '') AS upc_raw, item_pk, item_cpk, max(last_sold_at::DATE) AS last_sold
    FROM inventory
    GROUP BY ALL
)
SELECT upc_raw, item_pk, item_cpk, count(*) OVER (PARTITION BY upc_raw) AS n_items, last_sold,
       row_number() OVER (
           PARTITION BY upc_raw ORDER BY last_sold DESC NULLS LAST, item_pk, item_cpk
       ) AS place,
       place = 1 AS kept
FROM holders
QUALIFY n_items > 1
