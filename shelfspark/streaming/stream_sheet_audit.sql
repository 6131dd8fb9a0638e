WITH intake AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY sheet_id, line_no) AS line_id FROM {price_sheet_intake}
), audit AS (
    WITH vendor_quotes AS (FROM intake WHERE status = 'ok')
    SELECT line_id, matched, {anything_changed} AS changed FROM {price_audit}
)
SELECT sheet_id, s.vendor, count(line_no) AS n_lines,
       count(*) FILTER (status <> 'ok') AS n_rejected,
       count(*) FILTER (NOT matched) AS n_unmatched,
       count(*) FILTER (changed) AS n_changed,
       count(*) FILTER (matched AND NOT changed) AS n_unchanged
FROM {sheet_lines} s LEFT JOIN intake USING (sheet_id) LEFT JOIN audit USING (line_id)
GROUP BY ALL
