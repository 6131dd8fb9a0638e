WITH states AS (
    SELECT *,
           row_number() OVER newest_first AS age,
           bool_and(coalesce(NOT deleted AND retail > 0 AND cost > retail, false))
               OVER newest_first AS losing_ever_since
    FROM {listing_states}
    WINDOW newest_first AS (
        PARTITION BY item_pk, item_cpk, store_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    )
)
SELECT item_pk, item_cpk, store_id, first(cost ORDER BY age) AS cost,
       first(retail ORDER BY age) AS retail,
       first((retail - cost) / retail ORDER BY age) AS margin,
       last(changed_at ORDER BY age) AS losing_since
FROM states
WHERE losing_ever_since
GROUP BY ALL
