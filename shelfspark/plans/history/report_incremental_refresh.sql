SELECT * REPLACE (if(last_sold > DATE '2023-04-30', 'No', 'Yes') AS zero_mover)
FROM {report_after_changes: infinity}
