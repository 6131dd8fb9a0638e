SELECT upc_raw, store_id, r.upc, r.name, r.sub_dept, last_sold, zero_mover,
       l.store_id IS NOT NULL AS carried, cost, retail, margin,
       coalesce(supplier, '') AS supplier, coalesce(supplier_code, '') AS supplier_code,
       case_pack, coalesce(tax, '') AS tax
FROM (FROM {barcode_rows}, stores) r
LEFT JOIN {listings} l USING (item_pk, item_cpk, store_id)
LEFT JOIN {tax_status} USING (item_pk, item_cpk, store_id)
