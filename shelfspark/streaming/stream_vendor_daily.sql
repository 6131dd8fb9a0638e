WITH lines AS (
    SELECT DISTINCT * EXCLUDE (line_id),
           CASE WHEN curr_cost > 0 AND new_cost > curr_cost
                THEN (new_cost - curr_cost) / curr_cost END AS increase
    FROM {lookup_current}
)
SELECT coalesce(vendor, '') AS vendor, quoted_at::DATE AS quote_day, count(*) AS n_lines,
       count(*) FILTER (NOT matched) AS n_unmatched, count(increase) AS n_cost_up,
       max(increase) AS max_increase
FROM lines
GROUP BY 1, 2
