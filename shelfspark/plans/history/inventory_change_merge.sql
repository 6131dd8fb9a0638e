WITH latest AS {latest_changes: infinity}
SELECT * EXCLUDE (margin) FROM {listings} ANTI JOIN latest USING (item_pk, item_cpk, store_id)
UNION ALL BY NAME
SELECT * EXCLUDE (deleted) FROM latest WHERE NOT deleted
