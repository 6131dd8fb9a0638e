WITH split AS (
    SELECT sheet_id, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           string_split(lines[1], chr(9)) AS heading
    FROM price_sheets
)
SELECT sheet_id, lines,
       CASE WHEN heading[1] = 'Vendor:' THEN nullif(trim(heading[2], ' '), '') END AS vendor
FROM split
