CASE WHEN trim($1, ' ') <> '' THEN upper({canonical_code: $1}) END
