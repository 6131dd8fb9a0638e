WITH taxed AS (
    SELECT item_pk, item_cpk, store_id, sub_dept, coalesce(tax, '') AS tax
    FROM {listings} LEFT JOIN {tax_status} USING (item_pk, item_cpk, store_id)
    WHERE sub_dept <> ''
), usual AS (
    SELECT store_id, sub_dept, tax AS usual_tax,
           (sum(count(*)) OVER (PARTITION BY store_id, sub_dept))::BIGINT AS n_listings,
           count(*) AS n_usual
    FROM taxed
    GROUP BY store_id, sub_dept, tax
)
SELECT *
FROM taxed JOIN usual USING (store_id, sub_dept)
WHERE 5 * n_usual >= 4 * n_listings AND tax <> usual_tax
