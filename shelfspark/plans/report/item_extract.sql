SELECT DISTINCT * FROM {extract_layout}
