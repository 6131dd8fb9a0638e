WITH status AS {tax_status}
SELECT upc, brand, name, size, department, sub_dept, sub_dept_name,
       coalesce(family_line, '') AS family_line, linked_item, discontinued, last_sold, zero_mover,
       ab_cost, ab_retail, ab_margin, coalesce(ab_supplier, '') AS ab_supplier,
       coalesce(ab_supplier_code, '') AS ab_supplier_code, ab_case_pack,
       coalesce(ab.tax, '') AS ab_tax,
       vic_cost, vic_retail, vic_margin, coalesce(vic_supplier, '') AS vic_supplier,
       coalesce(vic_supplier_code, '') AS vic_supplier_code, vic_case_pack,
       coalesce(vic.tax, '') AS vic_tax,
       ptc_cost, ptc_retail, ptc_margin, coalesce(ptc_supplier, '') AS ptc_supplier,
       coalesce(ptc_supplier_code, '') AS ptc_supplier_code, ptc_case_pack,
       coalesce(ptc.tax, '') AS ptc_tax,
       upc_raw
FROM {barcode_rows}
LEFT JOIN family_lines USING (family_pk, family_cpk)
JOIN {store_margins} USING (item_pk, item_cpk)
LEFT JOIN (FROM status WHERE store_id = 12) ab USING (item_pk, item_cpk)
LEFT JOIN (FROM status WHERE store_id = 9) vic USING (item_pk, item_cpk)
LEFT JOIN (FROM status WHERE store_id = 6) ptc USING (item_pk, item_cpk)
