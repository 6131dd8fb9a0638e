WITH in_force AS (
    SELECT line_id, q.item_pk, q.item_cpk, new_cost, new_retail, ab_cost, ab_retail,
           CASE WHEN deleted THEN 'deleted' WHEN NOT deleted THEN 'change' ELSE 'snapshot' END
               AS basis,
           CASE basis WHEN 'snapshot' THEN ab_cost WHEN 'change' THEN cost END AS cost_then,
           CASE basis WHEN 'snapshot' THEN ab_retail WHEN 'change' THEN retail END AS retail_then
    FROM {quoted_items} q
    JOIN {attach_stores} USING (item_pk, item_cpk)
    LEFT JOIN (FROM inventory_changes WHERE store_id = 12) c
        ON c.item_pk = q.item_pk AND c.item_cpk = q.item_cpk AND changed_at <= quoted_at
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT line_id, item_pk, item_cpk, basis, cost_then, retail_then,
       1 - cost_then / nullif(retail_then, 0) AS margin_then,
       1 - new_cost / nullif(coalesce(new_retail, retail_then), 0) AS new_margin,
       cost_then IS DISTINCT FROM ab_cost OR retail_then IS DISTINCT FROM ab_retail AS stale
FROM in_force
