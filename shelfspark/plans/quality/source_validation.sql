WITH inventory_rules AS (
    SELECT count(*) OVER (PARTITION BY item_pk, item_cpk, store_id) > 1 AS repeated_listing,
           coalesce(trim(upc, ' '), '') = '' AS blank_upc,
           store_id NOT IN (SELECT store_id FROM stores) AS unknown_store,
           (family_pk IS NOT NULL OR family_cpk IS NOT NULL) AND NOT EXISTS (
               FROM family_lines f WHERE f.family_pk = i.family_pk AND f.family_cpk = i.family_cpk
           ) AS unknown_family,
           cost IS NULL OR retail IS NULL OR retail = 0 AS no_margin,
           last_sold_at::DATE > DATE '2024-01-31' AS future_sale
    FROM inventory i
), link_rules AS (
    SELECT NOT EXISTS (
               FROM inventory i WHERE i.item_pk = t.item_pk AND i.item_cpk = t.item_cpk
           ) AS orphan_link,
           EXISTS (
               FROM inventory i WHERE i.item_pk = t.item_pk AND i.item_cpk = t.item_cpk
           ) AND NOT EXISTS (
               FROM inventory i
               WHERE i.item_pk = t.item_pk AND i.item_cpk = t.item_cpk AND i.store_id = t.store_id
           ) AS unstocked_link,
           NOT EXISTS (
               FROM tax_labels l WHERE l.store_id = t.store_id AND l.tax_code = t.tax_code
           ) AS unlabelled_code
    FROM tax_links t
), quote_rules AS (
    SELECT coalesce(trim(upc, ' '), '') = '' AS quote_without_upc,
           coalesce(new_cost, 0) <= 0 AS quote_without_cost
    FROM vendor_quotes
), counted AS (
    SELECT 'inventory' AS source_table, count(*) AS n_rows, count(CASE WHEN COLUMNS(*) THEN 1 END)
    FROM inventory_rules
    UNION ALL BY NAME
    SELECT 'tax_links' AS source_table, count(*) AS n_rows, count(CASE WHEN COLUMNS(*) THEN 1 END)
    FROM link_rules
    UNION ALL BY NAME
    SELECT 'vendor_quotes' AS source_table, count(*) AS n_rows,
           count(CASE WHEN COLUMNS(*) THEN 1 END)
    FROM quote_rules
)
SELECT rule, source_table, n_rows, n_failed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (source_table, n_rows)) INTO NAME rule VALUE n_failed)
