WITH numbered AS (
    SELECT sheet_id, vendor, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM {sheet_lines}
), judged AS (
    SELECT *, string_split(line, chr(9)) AS c,
           CASE WHEN len(c) <> 12 THEN 'bad_cell_count'
                WHEN NOT regexp_full_match(trim(c[4], ' '), '[0-9]{0,9}')
                  OR NOT list_bool_and([
                         regexp_full_match(trim(amount, ' '), '([$]?-?[0-9]{1,9}([.][0-9]+)?)?')
                         FOR amount IN c[5:7]
                     ]) THEN 'bad_number'
                WHEN trim(c[1], ' ') = '' THEN 'no_upc'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN c END AS cells
    FROM numbered
    WHERE line_no > 2 AND trim(line, ' ' || chr(9)) <> ''
)
SELECT sheet_id, line_no, vendor, status,
       cells[1] AS upc, nullif(cells[2], '') AS description, nullif(cells[3], '') AS size_uom,
       nullif(trim(cells[4]), '')::INT AS new_case_pack,
       nullif(replace(trim(cells[5]), '$', ''), '')::DOUBLE AS new_cost,
       nullif(replace(trim(cells[6]), '$', ''), '')::DOUBLE AS new_retail,
       nullif(replace(trim(cells[7]), '$', ''), '')::DOUBLE AS srp,
       nullif(cells[8], '') AS new_supplier, nullif(cells[9], '') AS new_supplier_code,
       nullif(cells[10], '') AS new_sub_dept, nullif(cells[11], '') AS new_sub_dept_name,
       nullif(cells[12], '') AS new_tax, CASE WHEN status <> 'ok' THEN line END AS raw_line
FROM judged
