WITH report AS {report_layout}
SELECT 'thin_pantry' AS filter_name, * FROM {filter_report}
UNION ALL
SELECT 'loose_organic', * FROM report WHERE contains(lower(name), 'organic') AND family_line = ''
UNION ALL
SELECT 'recent_unpriced', * FROM report
WHERE last_sold BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' AND vic_retail IS NULL
