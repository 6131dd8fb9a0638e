SELECT store_id, coalesce(sub_dept, '') AS sub_dept,
       (row_number() OVER (
           PARTITION BY store_id, coalesce(sub_dept, '') ORDER BY margin, item_pk, item_cpk
       ))::INT AS place,
       item_pk, item_cpk, upc, name, cost, retail, margin
FROM {listings}
WHERE cost IS NOT NULL AND retail > 0 AND {sold_recently: last_sold_at}
QUALIFY place <= 10
