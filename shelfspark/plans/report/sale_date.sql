SELECT item_pk, item_cpk, store_id, last_sold_at, last_sold_at::DATE AS last_sold FROM inventory
