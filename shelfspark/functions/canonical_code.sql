CASE WHEN regexp_full_match(trim($1, ' '), '[0-9]+')
     THEN coalesce(nullif(ltrim(trim($1, ' '), '0'), ''), '0')
     ELSE $1 END
