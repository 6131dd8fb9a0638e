WITH margins AS (
    SELECT item_pk, item_cpk, store_id, coalesce(sub_dept, '') AS sub_dept, cost, retail, margin
    FROM {listings}
    WHERE margin IS NOT NULL
), quartiles AS (
    SELECT sub_dept,
           list(margin ORDER BY margin)[(count(*) + 3) // 4] AS q1,
           list(margin ORDER BY margin)[(3 * count(*) + 3) // 4] AS q3
    FROM margins
    GROUP BY sub_dept
)
SELECT *, CASE WHEN margin < q1 - 3 * (q3 - q1) THEN 'low'
               WHEN margin > q3 + 3 * (q3 - q1) THEN 'high' END AS side
FROM margins JOIN quartiles USING (sub_dept)
WHERE side IS NOT NULL
