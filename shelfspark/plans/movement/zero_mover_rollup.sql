SELECT CASE grouping(department, sub_dept) WHEN 0 THEN 'sub_dept' WHEN 1 THEN 'department'
            ELSE 'total' END AS level,
       department, sub_dept, count(*) AS n_rows,
       count(*) FILTER (zero_mover = 'Yes') AS n_zero_movers,
       count(*) FILTER (last_sold IS NULL) AS n_never_sold,
       count(*) FILTER (zero_mover = 'Yes' AND discontinued IS NOT TRUE) AS n_to_discontinue,
       count(*) FILTER (zero_mover = 'No' AND discontinued) AS n_discontinued_selling,
       n_zero_movers / n_rows AS zero_mover_share
FROM {barcode_rows}
GROUP BY ROLLUP (department, sub_dept)
HAVING count(*) > 0
