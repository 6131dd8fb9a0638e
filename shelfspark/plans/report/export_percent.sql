SELECT item_pk, item_cpk,
       {percent_text: ab_margin} AS ab_margin,
       {percent_text: vic_margin} AS vic_margin,
       {percent_text: ptc_margin} AS ptc_margin
FROM {store_margins}
