WITH costed AS (FROM {listings} WHERE cost > 0), best AS (
    FROM costed
    QUALIFY row_number() OVER (PARTITION BY item_pk, item_cpk ORDER BY cost, store_id) = 1
)
SELECT item_pk, item_cpk, c.store_id, c.cost, c.supplier, b.store_id AS best_store_id,
       b.cost AS best_cost, b.supplier AS best_supplier, b.supplier_code AS best_supplier_code,
       (c.cost - b.cost) / c.cost AS gap,
       coalesce(c.supplier = b.supplier AND c.supplier <> '', false) AS same_supplier
FROM costed c JOIN best b USING (item_pk, item_cpk)
WHERE c.cost > b.cost
