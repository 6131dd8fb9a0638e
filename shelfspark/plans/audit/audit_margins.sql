SELECT line_id, curr_margin, new_margin FROM {price_audit}
