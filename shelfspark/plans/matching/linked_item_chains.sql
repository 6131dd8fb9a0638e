WITH RECURSIVE nodes AS (
    SELECT lookup_key, name, {lookup_key: linked_item} AS next_key
    FROM {found_rows}
    WHERE lookup_key <> '0'
), links AS (
    SELECT lookup_key, next_key FROM nodes WHERE next_key IN (SELECT lookup_key FROM nodes)
), walked_back(lookup_key, end_key, end_name, hops) AS (
    SELECT lookup_key, lookup_key, name, 0::BIGINT FROM nodes ANTI JOIN links USING (lookup_key)
    UNION ALL
    SELECT l.lookup_key, end_key, end_name, hops + 1
    FROM walked_back w JOIN links l ON l.next_key = w.lookup_key
)
SELECT lookup_key, next_key, end_key, end_name, hops, end_key IS NULL AS loops
FROM links LEFT JOIN walked_back USING (lookup_key)
