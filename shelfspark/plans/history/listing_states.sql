SELECT item_pk, item_cpk, store_id, cost, retail, false AS deleted FROM {listings}
UNION BY NAME
SELECT item_pk, item_cpk, store_id, cost, retail, deleted, changed_at, change_id
FROM inventory_changes
