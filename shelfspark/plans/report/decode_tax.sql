SELECT item_pk, item_cpk, store_id, tax_code, coalesce(label, tax_code::VARCHAR) AS label
FROM tax_links LEFT JOIN tax_labels USING (store_id, tax_code)
WHERE tax_code IS NOT NULL
