SELECT upc_raw, lookup_key, name, ab_retail,
       first_value(upc_raw) OVER spellings AS found_upc_raw,
       first_value(name) OVER spellings AS found_name,
       first_value(ab_retail) OVER spellings AS found_ab_retail,
       ab_retail IS DISTINCT FROM found_ab_retail AS retail_differs
FROM {barcode_rows} JOIN {attach_stores} USING (item_pk, item_cpk)
WHERE lookup_key IS NOT NULL
WINDOW spellings AS (PARTITION BY lookup_key ORDER BY sub_dept, upc_raw)
QUALIFY row_number() OVER spellings > 1
