SELECT item_pk, item_cpk, store_id, {canonical_code: upc} AS upc FROM inventory
