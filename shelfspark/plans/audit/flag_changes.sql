SELECT line_id, matched, COLUMNS('_changed$') FROM {price_audit}
