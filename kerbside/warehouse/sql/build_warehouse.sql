-- uses: model_rows, check_list
SELECT model, if(model[:3] IN ('stg', 'int'), 'view', 'table') AS kind,
       count(record) AS n_rows, count(DISTINCT record) AS n_distinct_rows
FROM (SELECT DISTINCT model FROM check_list) LEFT JOIN model_rows USING (model)
GROUP BY model
