WITH codes AS (
    SELECT coalesce(upc, '') AS upc_raw, count(DISTINCT (item_pk, item_cpk)) AS n_items
    FROM inventory
    GROUP BY ALL
), checked AS (
    SELECT *, trim(upc_raw, ' ') AS code, ltrim(code, '0') AS digits,
           CASE WHEN regexp_full_match(digits, '[0-9]{8,14}') THEN (10 - list_sum([
               try_cast(digits[length(digits) - i] AS INT) * if(i % 2 = 1, 3, 1)
               FOR i IN range(1, length(digits))
           ]) % 10) % 10 END::INT AS check_digit
    FROM codes
)
SELECT upc_raw, n_items,
       CASE WHEN code = '' THEN 'blank'
            WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'text'
            WHEN digits = '' THEN 'placeholder'
            WHEN length(digits) <= 7 THEN 'short'
            WHEN length(digits) > 14 THEN 'too_long'
            WHEN right(digits, 1) = check_digit::VARCHAR THEN 'valid'
            ELSE 'invalid' END AS kind,
       check_digit
FROM checked
