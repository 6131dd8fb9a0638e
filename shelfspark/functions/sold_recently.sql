coalesce(($1)::DATE > DATE '2023-01-31', false)
