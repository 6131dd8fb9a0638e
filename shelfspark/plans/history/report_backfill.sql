SELECT report_year, report_month, department, count(*) AS n_rows,
       count(*) FILTER (zero_mover = 'Yes') AS n_zero_movers, avg(ab_margin) AS mean_ab_margin
FROM (
    FROM {report_on_day: 2024-01-31}
    UNION ALL FROM {report_on_day: 2024-02-29}
    UNION ALL FROM {report_on_day: 2024-03-31}
    UNION ALL FROM {report_on_day: 2024-04-30}
)
GROUP BY ALL
