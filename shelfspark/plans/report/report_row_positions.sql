SELECT upc_raw, sub_dept, name,
       row_number() OVER (ORDER BY sub_dept, upc_raw) AS row_position,
       row_number() OVER (PARTITION BY sub_dept ORDER BY upc_raw) AS sub_dept_position
FROM {barcode_rows}
