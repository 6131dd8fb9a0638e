SELECT * REPLACE (
    coalesce(upc, '') AS upc, coalesce(brand, '') AS brand, coalesce(name, '') AS name,
    coalesce(size, '') AS size, coalesce(department, '') AS department,
    coalesce(sub_dept, '') AS sub_dept, coalesce(sub_dept_name, '') AS sub_dept_name,
    coalesce(linked_item, '') AS linked_item, coalesce(supplier, '') AS supplier,
    coalesce(supplier_code, '') AS supplier_code
)
FROM inventory
