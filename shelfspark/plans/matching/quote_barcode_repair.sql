WITH lines AS (
    SELECT line_id, upc, {bare_digits: upc} AS typed FROM {quoted_items} WHERE item_pk IS NULL
), known AS (
    SELECT upc_raw, name, sub_dept, {bare_digits: upc} AS code FROM {barcode_rows}
), valid AS (
    SELECT *, left(code, -1) AS body FROM known WHERE {has_valid_check_digit: code}
), repaired AS (
    SELECT line_id, 1 AS place, 'separators' AS repair, upc_raw, name, sub_dept
    FROM lines JOIN known ON code = typed
    UNION ALL
    SELECT line_id, 2, 'missing_check_digit', upc_raw, name, sub_dept
    FROM lines JOIN valid ON body = typed
    UNION ALL
    SELECT line_id, 3, 'wrong_check_digit', upc_raw, name, sub_dept
    FROM lines JOIN valid ON body = left(typed, -1)
)
SELECT line_id, upc, repair, upc_raw, name
FROM lines LEFT JOIN repaired USING (line_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY place, sub_dept, upc_raw) = 1
