SELECT q.*, item_pk, item_cpk FROM {keyed_quotes} q LEFT JOIN {found_rows} USING (lookup_key)
