SELECT DISTINCT item_pk, item_cpk, tax_code AS ab_tax_code
FROM inventory LEFT JOIN (FROM tax_links WHERE store_id = 12) USING (item_pk, item_cpk)
