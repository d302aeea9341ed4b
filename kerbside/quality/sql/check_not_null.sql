-- uses: checked_values
SELECT model, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS failures
FROM check_list LEFT JOIN checked_values USING (model, column_name)
WHERE check_name = 'not_null'
GROUP BY ALL
