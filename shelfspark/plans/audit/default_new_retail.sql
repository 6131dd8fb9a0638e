SELECT line_id, curr_retail, new_retail FROM {price_audit}
