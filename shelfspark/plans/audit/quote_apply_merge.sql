WITH latest AS (
    SELECT *
    FROM {quoted_items}
    WHERE item_pk IS NOT NULL AND lookup_key <> '0'
    QUALIFY row_number() OVER (
        PARTITION BY item_pk, item_cpk ORDER BY quoted_at DESC, line_id DESC
    ) = 1
)
SELECT item_pk, item_cpk, coalesce(new_cost, cost) AS cost, coalesce(new_retail, retail) AS retail,
       coalesce(new_supplier, supplier) AS supplier,
       coalesce(new_supplier_code, supplier_code) AS supplier_code,
       coalesce(new_case_pack, case_pack) AS case_pack, line_id
FROM (FROM {listings} WHERE store_id = 12) FULL JOIN latest USING (item_pk, item_cpk)
