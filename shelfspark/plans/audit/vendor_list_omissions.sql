WITH quoted AS (
    SELECT lookup_key, {folded_text: vendor} AS sender FROM {keyed_quotes}
), selling AS (
    SELECT *, {folded_text: ab_supplier} AS sender
    FROM {barcode_rows} JOIN {attach_stores} USING (item_pk, item_cpk)
    WHERE zero_mover = 'No' AND discontinued IS NOT TRUE AND lookup_key <> '0'
)
SELECT upc_raw, name, ab_supplier, coalesce(ab_supplier_code, '') AS ab_supplier_code, last_sold,
       EXISTS (FROM quoted q WHERE q.lookup_key = s.lookup_key) AS quoted_elsewhere
FROM selling s
WHERE EXISTS (FROM quoted q WHERE q.sender = s.sender)
  AND NOT EXISTS (FROM quoted q WHERE q.sender = s.sender AND q.lookup_key = s.lookup_key)
