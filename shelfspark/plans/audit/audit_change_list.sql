WITH lines AS {lookup_current}, compared AS (
    SELECT line_id, vendor, upc_raw, matched, v.*
    FROM lines, LATERAL (VALUES
        ('case_pack', curr_case_pack::DOUBLE, new_case_pack::DOUBLE, NULL, NULL),
        ('cost', curr_cost, new_cost, NULL, NULL),
        ('retail', curr_retail, new_retail, NULL, NULL),
        ('supplier', NULL, NULL, curr_supplier, new_supplier),
        ('supplier_code', NULL, NULL, curr_supplier_code, new_supplier_code),
        ('sub_dept', NULL, NULL, curr_sub_dept, new_sub_dept),
        ('sub_dept_name', NULL, NULL, curr_sub_dept_name, new_sub_dept_name),
        ('tax', NULL, NULL, curr_tax, new_tax)
    ) v(attribute, curr_number, new_number, curr_text, new_text)
)
SELECT line_id, attribute, vendor, upc_raw, curr_number, new_number, curr_text, new_text
FROM compared
WHERE {attribute_changed: number} OR {attribute_changed: text}
