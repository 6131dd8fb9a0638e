WITH compared AS (
    SELECT q.* REPLACE (coalesce(new_retail, retail) AS new_retail), store_id, true AS matched,
           cost AS curr_cost, retail AS curr_retail, margin AS curr_margin,
           coalesce(supplier, '') AS curr_supplier, coalesce(tax, '') AS curr_tax
    FROM {quoted_items} q
    JOIN {listings} USING (item_pk, item_cpk)
    JOIN stores USING (store_id)
    LEFT JOIN {tax_status} USING (item_pk, item_cpk, store_id)
)
SELECT line_id, store_id, vendor, item_pk, item_cpk, curr_cost, new_cost, curr_retail, new_retail,
       curr_margin, (new_retail - new_cost) / nullif(new_retail, 0) AS new_margin,
       curr_supplier, curr_tax,
       {attribute_changed: cost} AS cost_changed,
       {attribute_changed: retail} AS retail_changed,
       {attribute_changed: supplier} AS supplier_changed,
       {attribute_changed: tax} AS tax_changed
FROM compared
