SELECT ['store_department', 'store', 'department', 'total'][grouping(store_id, department) + 1]
           AS level,
       store_id, department, count(*) AS n_listings, count(margin) AS n_with_margin,
       count(*) FILTER (margin < 0) AS n_negative, avg(margin) AS mean_margin,
       median(margin) AS median_margin, min(margin) AS min_margin, max(margin) AS max_margin
FROM (SELECT store_id, coalesce(department, '') AS department, margin FROM {listings})
GROUP BY CUBE (store_id, department)
HAVING count(*) > 0
