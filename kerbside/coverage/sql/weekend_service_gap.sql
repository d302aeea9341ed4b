-- uses: stop_measures
SELECT stop_id,
       coalesce(weekdays.total_pasadas, 0) AS weekday_visits,
       coalesce(weekends.total_pasadas, 0) AS weekend_visits,
       if(weekday_visits = 0, 0, weekdays.buses_por_hora) AS weekday_frequency,
       if(weekend_visits = 0, 0, weekends.buses_por_hora) AS weekend_frequency,
       weekend_frequency - weekday_frequency AS frequency_change,
       weekend_visits / weekdays.total_pasadas AS visit_ratio,
       CASE 0 WHEN weekend_visits THEN 'weekday_only' WHEN weekday_visits THEN 'weekend_only'
              ELSE 'both' END AS served_on
FROM (FROM stop_measures WHERE day_type = 'laborable') AS weekdays
FULL JOIN (FROM stop_measures WHERE day_type = 'fin_de_semana') AS weekends USING (stop_id)
