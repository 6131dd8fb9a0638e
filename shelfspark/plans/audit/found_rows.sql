SELECT *
FROM {barcode_rows}
WHERE lookup_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY sub_dept, upc_raw) = 1
