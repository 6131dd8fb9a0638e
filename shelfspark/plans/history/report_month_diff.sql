SELECT upc_raw,
       CASE WHEN o.upc IS NULL THEN 'added' WHEN n.upc IS NULL THEN 'removed' ELSE 'changed' END
           AS status,
       CASE WHEN status = 'changed' THEN concat_ws(',',
           {name_if_changed: upc}, {name_if_changed: brand}, {name_if_changed: name},
           {name_if_changed: size}, {name_if_changed: department}, {name_if_changed: sub_dept},
           {name_if_changed: sub_dept_name}, {name_if_changed: family_line},
           {name_if_changed: linked_item}, {name_if_changed: discontinued},
           {name_if_changed: last_sold}, {name_if_changed: zero_mover},
           {store_columns_changed: ab}, {store_columns_changed: vic}, {store_columns_changed: ptc}
       ) END AS changed_columns,
       o.zero_mover AS old_zero_mover, n.zero_mover AS new_zero_mover,
       o.ab_cost AS old_ab_cost, n.ab_cost AS new_ab_cost,
       o.ab_retail AS old_ab_retail, n.ab_retail AS new_ab_retail
FROM {report_layout} o FULL JOIN {report_on_day: 2024-02-29} n USING (upc_raw)
WHERE changed_columns IS DISTINCT FROM ''
