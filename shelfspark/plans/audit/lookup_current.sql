WITH found AS (
    SELECT lookup_key, upc_raw, r.brand, r.name, r.size AS system_size,
           r.sub_dept AS curr_sub_dept, r.sub_dept_name AS curr_sub_dept_name,
           cost AS curr_cost, retail AS curr_retail, coalesce(supplier, '') AS curr_supplier,
           coalesce(supplier_code, '') AS curr_supplier_code, case_pack AS curr_case_pack,
           coalesce(tax, '') AS curr_tax
    FROM {found_rows} r
    LEFT JOIN (FROM {listings} WHERE store_id = 12) USING (item_pk, item_cpk)
    LEFT JOIN (FROM {tax_status} WHERE store_id = 12) USING (item_pk, item_cpk)
)
SELECT *, upc_raw IS NOT NULL AS matched FROM {keyed_quotes} LEFT JOIN found USING (lookup_key)
