WITH RECURSIVE items AS (
    SELECT item_pk, item_cpk,
           row_number() OVER (
               ORDER BY max(last_sold_at::DATE) DESC NULLS LAST, item_pk, item_cpk
           ) AS place
    FROM inventory
    GROUP BY item_pk, item_cpk
), codes AS (
    SELECT DISTINCT place, nullif({lookup_key: upc}, '0') AS barcode,
           {folded_text: supplier} AS sender,
           CASE WHEN regexp_matches(supplier_code, '[1-9]') THEN {folded_text: supplier_code} END
               AS order_code
    FROM inventory JOIN items USING (item_pk, item_cpk)
), links AS (
    SELECT a.place, b.place AS other FROM codes a JOIN codes b USING (barcode)
    UNION
    SELECT a.place, b.place FROM codes a JOIN codes b USING (sender, order_code)
), reach(place, other) AS (
    SELECT place, place FROM items
    UNION
    SELECT reach.place, links.other FROM reach JOIN links ON links.place = reach.other
)
SELECT i.item_pk, i.item_cpk, k.item_pk AS keep_item_pk, k.item_cpk AS keep_item_cpk, cluster_size
FROM (SELECT place, min(other) AS best, count(*) AS cluster_size FROM reach GROUP BY place) c
JOIN items i ON i.place = c.place
JOIN items k ON k.place = c.best
