SELECT ['store_department', 'store', 'department', 'total'][grouping(store_id, department) + 1]
           AS level,
       store_id, department, count(*) AS n_rows, count(DISTINCT (item_pk, item_cpk)) AS items,
       count(DISTINCT {lookup_key: upc}) AS barcodes, count(DISTINCT nullif(brand, '')) AS brands
FROM {fill_blanks}
GROUP BY CUBE (store_id, department)
