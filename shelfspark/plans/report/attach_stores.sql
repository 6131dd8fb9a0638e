WITH listing AS {listings}
SELECT item_pk, item_cpk,
       ab.cost AS ab_cost, ab.retail AS ab_retail, ab.supplier AS ab_supplier,
       ab.supplier_code AS ab_supplier_code, ab.case_pack AS ab_case_pack,
       vic.cost AS vic_cost, vic.retail AS vic_retail, vic.supplier AS vic_supplier,
       vic.supplier_code AS vic_supplier_code, vic.case_pack AS vic_case_pack,
       ptc.cost AS ptc_cost, ptc.retail AS ptc_retail, ptc.supplier AS ptc_supplier,
       ptc.supplier_code AS ptc_supplier_code, ptc.case_pack AS ptc_case_pack
FROM (SELECT DISTINCT item_pk, item_cpk FROM inventory)
LEFT JOIN (FROM listing WHERE store_id = 12) ab USING (item_pk, item_cpk)
LEFT JOIN (FROM listing WHERE store_id = 9) vic USING (item_pk, item_cpk)
LEFT JOIN (FROM listing WHERE store_id = 6) ptc USING (item_pk, item_cpk)
