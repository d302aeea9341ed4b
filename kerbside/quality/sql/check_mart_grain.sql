-- uses: stop_frequency
SELECT * FROM (SELECT stop_id, day_type, count() AS filas FROM stop_frequency GROUP BY ALL)
WHERE filas >= 2
