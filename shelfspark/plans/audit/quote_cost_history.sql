SELECT line_id, vendor, lookup_key, quoted_at, new_cost,
       lag(line_id) OVER by_time AS previous_line_id,
       lag(new_cost) OVER by_time AS previous_cost,
       (new_cost - previous_cost) / previous_cost AS cost_change,
       (quoted_at::DATE - lag(quoted_at::DATE) OVER by_time)::INT AS days_between
FROM {keyed_quotes}
WHERE vendor IS NOT NULL AND new_cost > 0 AND lookup_key <> '0'
WINDOW by_time AS (PARTITION BY vendor, lookup_key ORDER BY quoted_at, line_id)
QUALIFY new_cost <> previous_cost
