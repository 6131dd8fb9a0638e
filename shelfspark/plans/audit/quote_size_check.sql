WITH lines AS (FROM {lookup_current} WHERE matched), pieces AS (
    SELECT size, unnest(regexp_extract(
               translate(size, 'BCGKLMOTXZ', 'bcgklmotxz'),
               '^ *(?:([0-9]+) *x)? *([0-9]+(?:[.][0-9]+)?) *([a-z]+) *$',
               ['multiplier', 'number', 'unit']
           ))
    FROM (SELECT size_uom AS size FROM lines UNION SELECT system_size FROM lines)
), sizes AS (
    SELECT size, base,
           coalesce(try_cast(multiplier AS DOUBLE), 1) * try_cast(number AS DOUBLE) * factor
               AS amount
    FROM pieces
    JOIN (VALUES ('g', 'g', 1), ('kg', 'g', 1000), ('oz', 'g', 28.35), ('lb', 'g', 453.6),
                 ('ml', 'ml', 1), ('l', 'ml', 1000), ('ct', 'ct', 1)) units(unit, base, factor)
        USING (unit)
    WHERE amount > 0
)
SELECT line_id, size_uom, system_size, q.amount AS quoted_amount, q.base AS quoted_unit,
       s.amount AS system_amount, s.base AS system_unit,
       CASE WHEN q.amount IS NULL OR s.amount IS NULL THEN 'unreadable'
            WHEN q.base <> s.base THEN 'other_unit'
            WHEN q.amount / s.amount < 0.975 THEN 'smaller'
            WHEN q.amount / s.amount > 1.025 THEN 'larger'
            ELSE 'same' END AS verdict
FROM lines
LEFT JOIN sizes q ON q.size = size_uom
LEFT JOIN sizes s ON s.size = system_size
