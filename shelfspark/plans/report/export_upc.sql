SELECT upc_raw, {display_code: upc} AS upc FROM {barcode_rows}
