SELECT lookup_key, upc_raw, sub_dept, name FROM {found_rows}
