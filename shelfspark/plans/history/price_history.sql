WITH states AS (
    SELECT *
    FROM {listing_states}
    QUALIFY row_number() OVER (
        PARTITION BY item_pk, item_cpk, store_id, changed_at ORDER BY change_id DESC
    ) = 1
), marked AS (
    SELECT *, lead(changed_at) OVER by_time AS next_at,
           NOT deleted AND (lag(deleted, 1, true) OVER by_time
                            OR cost IS DISTINCT FROM lag(cost) OVER by_time
                            OR retail IS DISTINCT FROM lag(retail) OVER by_time) AS starts
    FROM states
    WINDOW by_time AS (PARTITION BY item_pk, item_cpk, store_id ORDER BY changed_at NULLS FIRST)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (
               PARTITION BY item_pk, item_cpk, store_id ORDER BY changed_at NULLS FIRST
           ))::INT AS version
    FROM marked
)
SELECT item_pk, item_cpk, store_id, version,
       first(changed_at ORDER BY changed_at NULLS FIRST) AS valid_from,
       last(next_at ORDER BY changed_at NULLS FIRST) AS valid_to,
       cost, retail, (retail - cost) / nullif(retail, 0) AS margin
FROM numbered
WHERE NOT deleted
GROUP BY item_pk, item_cpk, store_id, version, cost, retail
