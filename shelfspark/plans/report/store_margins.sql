SELECT *,
       (ab_retail - ab_cost) / nullif(ab_retail, 0) AS ab_margin,
       (vic_retail - vic_cost) / nullif(vic_retail, 0) AS vic_margin,
       (ptc_retail - ptc_cost) / nullif(ptc_retail, 0) AS ptc_margin
FROM {attach_stores}
