SELECT * FROM {stamp_period}
