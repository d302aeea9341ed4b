-- uses: stop_visits, stage_stops
SELECT stop_id, day_type, count(*) AS total_pasadas,
       count(DISTINCT arrival_interval // 3600) AS horas_con_servicio,
       (200 * total_pasadas + horas_con_servicio) // nullif(2 * horas_con_servicio, 0) / 100
           AS buses_por_hora,
       min(arrival_interval) AS primera_pasada, max(arrival_interval) AS ultima_pasada
FROM stop_visits SEMI JOIN stage_stops USING (stop_id)
GROUP BY stop_id, day_type
