SELECT line_id, vendor, upc, brand, description, size_uom, system_size, name,
       curr_case_pack, new_case_pack, curr_cost, new_cost, curr_retail, new_retail, srp,
       (curr_retail - curr_cost) / nullif(curr_retail, 0) AS curr_margin,
       (new_retail - new_cost) / nullif(new_retail, 0) AS new_margin,
       curr_supplier, new_supplier, curr_supplier_code, new_supplier_code,
       curr_sub_dept, new_sub_dept, curr_sub_dept_name, new_sub_dept_name, curr_tax, new_tax,
       matched,
       {attribute_changed: case_pack} AS case_pack_changed,
       {attribute_changed: cost} AS cost_changed,
       {attribute_changed: retail} AS retail_changed,
       {attribute_changed: supplier} AS supplier_changed,
       {attribute_changed: supplier_code} AS supplier_code_changed,
       {attribute_changed: sub_dept} AS sub_dept_changed,
       {attribute_changed: sub_dept_name} AS sub_dept_name_changed,
       {attribute_changed: tax} AS tax_changed
FROM (SELECT * REPLACE (coalesce(new_retail, curr_retail) AS new_retail) FROM {lookup_current})
