-- uses: checked_values
SELECT model, column_name, value, parent_model, n
FROM check_list JOIN checked_values AS child USING (model, column_name)
WHERE check_name = 'relationships' AND value IS NOT NULL AND NOT EXISTS (
    FROM checked_values AS parent
    WHERE parent.model = parent_model
      AND parent.column_name = child.column_name AND parent.value = child.value)
