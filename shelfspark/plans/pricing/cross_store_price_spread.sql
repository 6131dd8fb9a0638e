SELECT item_pk, item_cpk, count(*) AS n_stores, count(DISTINCT retail) AS n_prices,
       min(retail) AS min_retail, first(store_id ORDER BY retail, store_id) AS min_store_id,
       max(retail) AS max_retail, first(store_id ORDER BY retail DESC, store_id) AS max_store_id,
       (max_retail - min_retail) / min_retail AS spread
FROM {listings}
WHERE retail > 0
GROUP BY item_pk, item_cpk
HAVING n_prices > 1
