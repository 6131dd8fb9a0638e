CASE WHEN o.$1 IS DISTINCT FROM n.$1 THEN '$1' END
