SELECT DISTINCT item_pk, item_cpk, gst.tax_code AS vic_gst_code, pst.tax_code AS vic_pst_code
FROM (SELECT DISTINCT item_pk, item_cpk FROM inventory)
LEFT JOIN (FROM tax_links WHERE store_id = 9 AND tax_code <> 7) gst USING (item_pk, item_cpk)
LEFT JOIN (FROM tax_links WHERE store_id = 9 AND tax_code <> 2) pst USING (item_pk, item_cpk)
