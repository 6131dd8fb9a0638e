WITH priced AS (
    SELECT item_pk, item_cpk, store_id, family_pk, family_cpk, family_line, retail,
           count(*) OVER (PARTITION BY store_id, family_pk, family_cpk, retail) AS n_alike
    FROM {listings} JOIN family_lines USING (family_pk, family_cpk)
    WHERE retail > 0
)
SELECT * EXCLUDE (n_alike),
       first_value(retail) OVER (shelf ORDER BY n_alike DESC, retail DESC) AS family_retail,
       count(*) OVER shelf AS n_listings, max(n_alike) OVER shelf AS n_at_family_retail
FROM priced
WINDOW shelf AS (PARTITION BY store_id, family_pk, family_cpk)
QUALIFY retail <> family_retail
