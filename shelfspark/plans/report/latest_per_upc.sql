SELECT coalesce(upc, '') AS upc_raw, item_pk, item_cpk, last_sold_at::DATE AS last_sold,
       upc, brand, name, size, department, sub_dept, sub_dept_name, family_pk, family_cpk,
       linked_item, discontinued, last_sold_at
FROM inventory
QUALIFY row_number() OVER (
    PARTITION BY coalesce(upc, '')
    ORDER BY last_sold_at::DATE DESC NULLS LAST, item_pk, item_cpk, store_id, upc NULLS FIRST,
             brand NULLS FIRST, name NULLS FIRST, size NULLS FIRST, department NULLS FIRST,
             sub_dept NULLS FIRST, sub_dept_name NULLS FIRST, family_pk NULLS FIRST,
             family_cpk NULLS FIRST, linked_item NULLS FIRST, discontinued NULLS FIRST,
             last_sold_at NULLS FIRST
) = 1
