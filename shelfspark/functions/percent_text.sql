(($1) * 100)::VARCHAR::DECIMAL(38, 2)::VARCHAR || '%'
