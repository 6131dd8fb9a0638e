WITH ten_thousandths AS (
    SELECT line_id,
           (curr_cost::VARCHAR::DECIMAL(30, 4) * 10000)::HUGEINT AS cost,
           (curr_retail::VARCHAR::DECIMAL(30, 4) * 10000)::HUGEINT AS retail,
           (new_cost::VARCHAR::DECIMAL(30, 4) * 10000)::HUGEINT AS quoted,
           (srp::VARCHAR::DECIMAL(30, 4) * 10000)::HUGEINT AS advised
    FROM {lookup_current}
), priced AS (
    SELECT *, (quoted * retail + cost * 100 - 1) // (cost * 100) * 100 AS suggested
    FROM ten_thousandths
    WHERE cost > 0 AND retail > 0 AND quoted > 0 AND quoted <> cost
)
SELECT line_id, cost / 1e4 AS curr_cost, retail / 1e4 AS curr_retail, quoted / 1e4 AS new_cost,
       advised / 1e4 AS srp, suggested / 1e4 AS suggested_retail,
       (suggested - quoted) / suggested AS suggested_margin, suggested > advised AS above_srp
FROM priced
