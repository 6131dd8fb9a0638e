SELECT item_pk, item_cpk, store_id, string_agg(label, '+' ORDER BY tax_code) AS tax
FROM (SELECT DISTINCT * FROM {decode_tax})
GROUP BY ALL
