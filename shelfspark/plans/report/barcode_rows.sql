SELECT upc_raw, item_pk, item_cpk, family_pk, family_cpk, {lookup_key: upc_raw} AS lookup_key,
       {canonical_code: upc_raw} AS upc, coalesce(brand, '') AS brand, coalesce(name, '') AS name,
       coalesce(size, '') AS size, coalesce(department, '') AS department,
       coalesce(sub_dept, '') AS sub_dept, coalesce(sub_dept_name, '') AS sub_dept_name,
       coalesce(linked_item, '') AS linked_item, discontinued, last_sold,
       if({sold_recently: last_sold}, 'No', 'Yes') AS zero_mover
FROM {latest_per_upc}
