-- uses: clean_visits, clean_stops, calendar_day_types
SELECT agency_id, stop_id, day_type, count(*) AS total_pasadas,
       count(DISTINCT arrival_s // 3600) AS horas_con_servicio,
       (200 * total_pasadas + horas_con_servicio) // (2 * horas_con_servicio) / 100 AS buses_por_hora,
       min(arrival_s) AS primera_pasada, max(arrival_s) AS ultima_pasada
FROM (SELECT DISTINCT trip_id, agency_id, day_type
      FROM trips JOIN routes USING (route_id) JOIN calendar_day_types USING (service_id))
JOIN clean_visits USING (trip_id)
JOIN clean_stops USING (stop_id)
WHERE arrival_s IS NOT NULL
GROUP BY agency_id, stop_id, day_type
