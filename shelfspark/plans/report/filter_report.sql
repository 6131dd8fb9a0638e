SELECT *
FROM {report_layout}
WHERE lower(department) IN ('grocery', 'snacks', 'beverages') AND ab_margin BETWEEN 0 AND 0.3
