SELECT * REPLACE (if(last_sold > DATE '$1' - INTERVAL 1 YEAR, 'No', 'Yes') AS zero_mover),
       year(DATE '$1')::INT AS report_year, month(DATE '$1')::INT AS report_month
FROM {report_after_changes: $1}
