-- uses: model_rows, check_list
SELECT model, column_name, record ->> column_name AS value, count(*) AS n
FROM model_rows JOIN check_list USING (model)
WHERE check_name = 'not_null'
GROUP BY ALL
