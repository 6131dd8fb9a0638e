SELECT count(*) AS n_inventory_rows,
       count(DISTINCT (item_pk, item_cpk)) AS n_items,
       {row_count} AS n_rows,
       count(DISTINCT coalesce(upc, '')) AS n_report_rows
FROM inventory
