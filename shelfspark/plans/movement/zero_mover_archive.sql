WITH RECURSIVE items AS (
    SELECT item_pk, item_cpk, count(*) AS n_rows,
           bool_and(discontinued IS TRUE AND NOT {sold_recently: last_sold_at}) AS dead
    FROM inventory
    GROUP BY item_pk, item_cpk
), codes AS (
    SELECT DISTINCT item_pk, item_cpk, nullif({lookup_key: upc}, '0') AS held,
           {lookup_key: linked_item} AS linked
    FROM inventory
), staying(item_pk, item_cpk) AS (
    SELECT item_pk, item_cpk FROM items WHERE NOT dead
    UNION
    SELECT holder.item_pk, holder.item_cpk
    FROM staying JOIN codes USING (item_pk, item_cpk) JOIN codes holder ON holder.held = codes.linked
), links AS (
    SELECT item_pk, item_cpk, count(*) AS n_links FROM tax_links GROUP BY item_pk, item_cpk
), judged AS (
    SELECT item_pk, item_cpk, dead, n_rows, coalesce(n_links, 0) AS n_links, stays IS TRUE AS stays
    FROM items
    LEFT JOIN (SELECT *, true AS stays FROM staying) USING (item_pk, item_cpk)
    LEFT JOIN links USING (item_pk, item_cpk)
)
SELECT item_pk, item_cpk,
       CASE WHEN NOT dead THEN 'live' WHEN stays THEN 'needed' ELSE 'archived' END AS status,
       if(stays, n_rows, 0) AS n_kept_rows, if(stays, 0, n_rows) AS n_archived_rows,
       if(stays, n_links, 0) AS n_kept_links, if(stays, 0, n_links) AS n_archived_links
FROM judged
