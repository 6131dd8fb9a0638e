SELECT item_pk, item_cpk,
       max(cost) FILTER (store_id = 12) AS ab_cost,
       max(retail) FILTER (store_id = 12) AS ab_retail,
       (ab_retail - ab_cost) / nullif(ab_retail, 0) AS ab_margin,
       max(cost) FILTER (store_id = 9) AS vic_cost,
       max(retail) FILTER (store_id = 9) AS vic_retail,
       (vic_retail - vic_cost) / nullif(vic_retail, 0) AS vic_margin,
       max(cost) FILTER (store_id = 6) AS ptc_cost,
       max(retail) FILTER (store_id = 6) AS ptc_retail,
       (ptc_retail - ptc_cost) / nullif(ptc_retail, 0) AS ptc_margin
FROM {inventory_change_merge}
WHERE store_id IN (12, 9, 6)
GROUP BY item_pk, item_cpk
