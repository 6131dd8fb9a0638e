SELECT coalesce(vendor, '') AS vendor,
       count(*) AS n_lines,
       count(*) FILTER (matched) AS n_matched,
       count(*) FILTER {anything_changed} AS n_changed,
       count(*) FILTER (comparable AND new_cost > curr_cost) AS n_cost_up,
       count(*) FILTER (comparable AND new_cost < curr_cost) AS n_cost_down,
       median((new_cost - curr_cost) / nullif(curr_cost, 0)) FILTER (comparable)
           AS median_cost_change,
       avg(curr_margin) FILTER (new_margin IS NOT NULL) AS mean_curr_margin,
       avg(new_margin) FILTER (curr_margin IS NOT NULL) AS mean_new_margin
FROM (SELECT *, curr_cost > 0 AND new_cost > 0 AS comparable FROM {price_audit})
GROUP BY 1
