WITH supplied AS (
    SELECT * REPLACE (coalesce(supplier, '') AS supplier),
           count(DISTINCT coalesce(supplier, '')) OVER (PARTITION BY item_pk, item_cpk) = 1 AS sole
    FROM {listings}
)
SELECT supplier, count(*) AS n_listings, count(DISTINCT (item_pk, item_cpk)) AS n_items,
       count(DISTINCT store_id) AS n_stores,
       count(DISTINCT (item_pk, item_cpk)) FILTER (sole) AS n_sole_items,
       count(*) FILTER (NOT {sold_recently: last_sold_at}) AS n_unsold,
       median(margin) AS median_margin
FROM supplied
GROUP BY supplier
