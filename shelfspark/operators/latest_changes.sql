SELECT *
FROM inventory_changes
WHERE changed_at::DATE <= DATE '$1'
QUALIFY row_number() OVER (
    PARTITION BY item_pk, item_cpk, store_id ORDER BY changed_at DESC, change_id DESC
) = 1
