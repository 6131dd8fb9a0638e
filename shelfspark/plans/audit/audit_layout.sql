SELECT * FROM {price_audit}
