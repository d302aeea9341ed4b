-- uses: checked_values
SELECT model, column_name, value, n
FROM check_list JOIN checked_values USING (model, column_name)
WHERE check_name = 'unique' AND value IS NOT NULL AND n > 1
