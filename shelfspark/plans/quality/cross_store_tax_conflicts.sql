WITH liable AS (
    SELECT item_pk, item_cpk, label, store_id, bool_or(t.tax_code IS NOT NULL) AS charges
    FROM inventory
    JOIN tax_labels USING (store_id)
    LEFT JOIN tax_links t USING (item_pk, item_cpk, store_id, tax_code)
    GROUP BY ALL
)
SELECT item_pk, item_cpk, label,
       count(*) FILTER (charges) AS n_charging,
       count(*) FILTER (NOT charges) AS n_exempt,
       string_agg(store_id, ',' ORDER BY store_id) FILTER (NOT charges) AS exempt_stores
FROM liable
GROUP BY ALL
HAVING n_charging > 0 AND n_exempt > 0
