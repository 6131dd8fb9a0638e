nullif(upper(trim($1, ' ')), '')
