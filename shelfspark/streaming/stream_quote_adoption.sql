SELECT line_id, vendor, q.lookup_key, count(DISTINCT store_id) AS n_stores,
       first(change_id ORDER BY changed_at, change_id) AS first_change_id,
       min(changed_at) AS confirmed_at
FROM {keyed_quotes} q
LEFT JOIN (SELECT *, {lookup_key: upc} AS lookup_key FROM inventory_changes WHERE NOT deleted) c
    ON c.lookup_key = q.lookup_key AND cost = new_cost
   AND changed_at BETWEEN quoted_at AND quoted_at + INTERVAL 14 DAY
WHERE new_cost > 0 AND q.lookup_key <> '0'
GROUP BY ALL
