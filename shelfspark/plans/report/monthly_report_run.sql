WITH january AS {stamp_period}
SELECT * FROM january
UNION ALL
SELECT * REPLACE (
    if(last_sold > DATE '2023-02-28', 'No', 'Yes') AS zero_mover,
    2 AS report_month,
    '2024 February' AS report_period
)
FROM january
