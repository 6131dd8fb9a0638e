SELECT store_id, coalesce(department, '') AS department, count(*) AS n_listings,
       count(*) - count(last_sold_at) AS n_never_sold,
       count(*) - count(*) FILTER (last_sold_at::DATE > DATE '2023-10-31') AS unsold_3m,
       count(*) - count(*) FILTER (last_sold_at::DATE > DATE '2023-07-31') AS unsold_6m,
       count(*) - count(*) FILTER (last_sold_at::DATE > DATE '2023-01-31') AS unsold_12m,
       count(*) - count(*) FILTER (last_sold_at::DATE > DATE '2022-01-31') AS unsold_24m
FROM {listings}
GROUP BY 1, 2
