SELECT * FROM {report_layout} ORDER BY sub_dept, upc_raw
