WITH judged AS (
    SELECT *, coalesce(new_case_pack, curr_case_pack) AS pack, new_cost / curr_cost AS ratio,
           CASE WHEN ratio * ratio > pack THEN 'quote'
                WHEN ratio * ratio * pack < 1 THEN 'system' END AS suspect
    FROM {price_audit}
    WHERE coalesce(new_case_pack, curr_case_pack) >= 2 AND curr_cost > 0 AND new_cost > 0
)
SELECT line_id, pack, curr_cost, new_cost, ratio, suspect,
       if(suspect = 'quote', new_cost, curr_cost) / pack AS unit_cost,
       1 - unit_cost / nullif(if(suspect = 'quote', new_retail, curr_retail), 0) AS unit_margin
FROM judged
WHERE suspect IS NOT NULL
