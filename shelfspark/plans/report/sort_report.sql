SELECT sub_dept, upc_raw, name FROM {barcode_rows} ORDER BY sub_dept, upc_raw
