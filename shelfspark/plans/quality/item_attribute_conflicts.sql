WITH stated AS (
    SELECT DISTINCT item_pk, item_cpk, store_id, attribute, value
    FROM (
        UNPIVOT {fill_blanks} ON upc, brand, name, size, department, sub_dept
        INTO NAME attribute VALUE value
    )
), conflicts AS (
    SELECT item_pk, item_cpk, attribute, count(*) AS n_values,
           first(value ORDER BY n_stores DESC, value) AS usual_value
    FROM (SELECT item_pk, item_cpk, attribute, value, count(*) AS n_stores FROM stated GROUP BY ALL)
    GROUP BY ALL
)
SELECT item_pk, item_cpk, attribute, n_values, usual_value,
       array_to_string(list_sort(list(DISTINCT store_id)), ',') AS odd_stores
FROM stated JOIN conflicts USING (item_pk, item_cpk, attribute)
WHERE value <> usual_value
GROUP BY item_pk, item_cpk, attribute, n_values, usual_value
