SELECT *, {lookup_key: upc} AS lookup_key FROM vendor_quotes
