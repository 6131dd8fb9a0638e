WITH standing AS (
    SELECT *
    FROM {lookup_current}
    WHERE vendor IS NOT NULL AND new_cost > 0 AND lookup_key <> '0'
    QUALIFY row_number() OVER (
        PARTITION BY lookup_key, vendor ORDER BY quoted_at DESC, line_id DESC
    ) = 1
)
SELECT lookup_key, count(*) OVER (PARTITION BY lookup_key) AS n_vendors, line_id, vendor,
       new_cost AS best_cost, lead(new_cost) OVER by_cost AS runner_up_cost, curr_cost,
       curr_cost - new_cost AS saving
FROM standing
WINDOW by_cost AS (PARTITION BY lookup_key ORDER BY new_cost, line_id)
QUALIFY row_number() OVER by_cost = 1
