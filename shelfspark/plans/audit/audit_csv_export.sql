SELECT * EXCLUDE (
    matched, case_pack_changed, cost_changed, retail_changed, supplier_changed,
    supplier_code_changed, sub_dept_changed, sub_dept_name_changed, tax_changed
) REPLACE ({percent_text: curr_margin} AS curr_margin, {percent_text: new_margin} AS new_margin)
FROM {price_audit}
