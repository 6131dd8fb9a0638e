WITH taxes AS (
    SELECT item_pk, item_cpk, store_id, string_agg(tax_code, '+' ORDER BY tax_code) AS tax_codes
    FROM (SELECT DISTINCT * FROM tax_links)
    GROUP BY item_pk, item_cpk, store_id
)
SELECT keep_item_pk AS item_pk, keep_item_cpk AS item_cpk,
       listing.* EXCLUDE (item_pk, item_cpk, margin),
       listing.item_pk AS source_item_pk, listing.item_cpk AS source_item_cpk,
       count(*) OVER cluster_in_store AS n_listings, coalesce(tax_codes, '') AS tax_codes
FROM {listings} listing
JOIN {duplicate_item_clusters} USING (item_pk, item_cpk)
LEFT JOIN taxes USING (item_pk, item_cpk, store_id)
WINDOW cluster_in_store AS (PARTITION BY keep_item_pk, keep_item_cpk, store_id)
QUALIFY row_number() OVER (
    cluster_in_store ORDER BY last_sold_at::DATE DESC NULLS LAST, listing.item_pk, listing.item_cpk
) = 1
