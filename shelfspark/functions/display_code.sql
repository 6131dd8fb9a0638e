CASE WHEN regexp_full_match($1, '[0-9]+')
     THEN regexp_replace(repeat('0', greatest(12 - length($1), 0)) || $1,
                         '^(.+)(.....)(.....)(.)$', '\1 \2 \3 \4')
     ELSE $1 END
