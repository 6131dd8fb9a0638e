WITH names AS (
    SELECT sub_dept, sub_dept_name, count(DISTINCT (item_pk, item_cpk)) AS n_items
    FROM {fill_blanks}
    WHERE sub_dept <> ''
    GROUP BY ALL
)
SELECT *,
       first_value(sub_dept_name) OVER (
           PARTITION BY sub_dept ORDER BY n_items DESC, sub_dept_name
       ) AS usual_name,
       sub_dept_name = usual_name AS is_usual
FROM names
QUALIFY count(*) OVER (PARTITION BY sub_dept) > 1
