nullif(regexp_extract(
    translate($1, '０１２３４５６７８９- ' || chr(9) || chr(10) || chr(13), '0123456789'),
    '^0*([0-9]*)$', 1
), '')
