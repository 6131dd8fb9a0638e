SELECT *, (retail - cost) / nullif(retail, 0) AS margin
FROM inventory
QUALIFY row_number() OVER (
    PARTITION BY item_pk, item_cpk, store_id
    ORDER BY cost DESC NULLS LAST, retail DESC NULLS LAST, supplier DESC NULLS LAST,
             supplier_code DESC NULLS LAST, case_pack DESC NULLS LAST, upc DESC NULLS LAST,
             brand DESC NULLS LAST, name DESC NULLS LAST, size DESC NULLS LAST,
             department DESC NULLS LAST, sub_dept DESC NULLS LAST, sub_dept_name DESC NULLS LAST,
             family_pk DESC NULLS LAST, family_cpk DESC NULLS LAST, linked_item DESC NULLS LAST,
             discontinued DESC NULLS LAST, last_sold_at DESC NULLS LAST
) = 1
