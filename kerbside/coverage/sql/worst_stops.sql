-- uses: stop_frequency
SELECT day_type,
       (row_number() OVER (PARTITION BY day_type ORDER BY buses_por_hora, stop_id, stop_name))::INTEGER
           AS place,
       stop_id, stop_name, buses_por_hora, total_pasadas, horas_con_servicio
FROM stop_frequency
QUALIFY place <= 15
