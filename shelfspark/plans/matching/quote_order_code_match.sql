SELECT line_id,
       count(DISTINCT (i.item_pk, i.item_cpk)) FILTER (i.item_pk IS NOT NULL) AS n_candidates,
       first(i.item_pk ORDER BY last_sold_at::DATE DESC NULLS LAST, i.item_pk, i.item_cpk)
           AS item_pk,
       first(i.item_cpk ORDER BY last_sold_at::DATE DESC NULLS LAST, i.item_pk, i.item_cpk)
           AS item_cpk
FROM (FROM {quoted_items} WHERE item_pk IS NULL) q
LEFT JOIN (FROM inventory WHERE regexp_matches(supplier_code, '[1-9]')) i
    ON {folded_text: supplier} = {folded_text: vendor}
   AND {folded_text: supplier_code} = {folded_text: new_supplier_code}
GROUP BY line_id
