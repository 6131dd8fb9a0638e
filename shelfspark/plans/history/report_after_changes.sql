WITH latest AS {latest_changes: $1}, edited AS MATERIALIZED (
    SELECT * FROM inventory ANTI JOIN latest USING (item_pk, item_cpk, store_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, deleted) FROM latest WHERE NOT deleted
)
SELECT * FROM (WITH inventory AS (FROM edited) FROM {report_layout})
