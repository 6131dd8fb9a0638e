SELECT *, 2024 AS report_year, 1 AS report_month, '2024 January' AS report_period
FROM {report_layout}
