"""Column expressions for barcodes, dates, money, sizes and text, using only Spark built-ins."""
