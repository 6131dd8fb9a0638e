list_distinct(regexp_extract_all(lower(coalesce($1, '')), '[\pL\p{Nd}]+'))
