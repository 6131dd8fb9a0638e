SELECT item_pk, item_cpk, store_id, family_pk, family_cpk, family_line
FROM inventory LEFT JOIN family_lines USING (family_pk, family_cpk)
