WITH members AS (
    SELECT DISTINCT family_pk, family_cpk, item_pk, item_cpk,
           max(last_sold_at::DATE) OVER (PARTITION BY item_pk, item_cpk) AS sold
    FROM inventory
)
SELECT family_pk, family_cpk, family_line, count(item_pk) AS n_items,
       count(item_pk) FILTER (NOT {sold_recently: sold}) AS n_zero_movers, max(sold) AS last_sold,
       CASE WHEN n_items = 0 THEN 'empty' WHEN n_zero_movers = n_items THEN 'dead'
            WHEN n_zero_movers = 0 THEN 'active' ELSE 'mixed' END AS status
FROM family_lines LEFT JOIN members USING (family_pk, family_cpk)
GROUP BY family_pk, family_cpk, family_line
