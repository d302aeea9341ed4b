-- uses: checked_values
SELECT model, column_name, value, n
FROM check_list JOIN checked_values USING (model, column_name)
WHERE check_name = 'accepted_values'
  AND column_name || '=' || value
      NOT IN ('agency_id=AG0', 'route_type=3', 'day_type=laborable', 'day_type=fin_de_semana')
