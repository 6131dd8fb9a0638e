SELECT upc, brand, name, size, department, sub_dept, sub_dept_name, family_line, linked_item,
       discontinued, last_sold_at,
       ab_cost, ab_retail, ab_supplier, ab_supplier_code, ab_case_pack, ab_tax_code,
       vic_cost, vic_retail, vic_supplier, vic_supplier_code, vic_case_pack,
       vic_gst_code, vic_pst_code,
       ptc_cost, ptc_retail, ptc_supplier, ptc_supplier_code, ptc_case_pack,
       ptc.tax_code AS ptc_tax_code
FROM inventory
LEFT JOIN family_lines USING (family_pk, family_cpk)
JOIN {attach_stores} USING (item_pk, item_cpk)
JOIN {attach_tax_code} USING (item_pk, item_cpk)
JOIN {attach_tax_pair} USING (item_pk, item_cpk)
LEFT JOIN (SELECT DISTINCT * FROM tax_links WHERE store_id = 6) ptc USING (item_pk, item_cpk)
