case_pack_changed OR cost_changed OR retail_changed OR supplier_changed
OR supplier_code_changed OR sub_dept_changed OR sub_dept_name_changed OR tax_changed
