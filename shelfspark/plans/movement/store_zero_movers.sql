WITH sales AS (
    SELECT item_pk, item_cpk, store_id, max(last_sold_at::DATE) AS last_sold
    FROM inventory
    GROUP BY ALL
), active AS (
    SELECT item_pk, item_cpk, count(*) AS n_active_stores,
           first(store_id ORDER BY last_sold DESC, store_id) AS best_store_id,
           max(last_sold) AS best_last_sold
    FROM sales
    WHERE {sold_recently: last_sold}
    GROUP BY ALL
)
SELECT * FROM sales JOIN active USING (item_pk, item_cpk) WHERE NOT {sold_recently: last_sold}
