-- uses: stop_frequency, route_dimension, stage_calendar
-- The rows of all eleven models as JSON, so that one statement can look at any of their columns.
SELECT 'stg_routes' AS model, to_json(r) AS record FROM stage_routes AS r
UNION ALL SELECT 'stg_trips', to_json(r) FROM stage_trips AS r
UNION ALL SELECT 'stg_stop_times', to_json(r) FROM stage_stop_times AS r
UNION ALL SELECT 'stg_stops', to_json(r) FROM stage_stops AS r
UNION ALL SELECT 'stg_calendar', to_json(r) FROM stage_calendar AS r
UNION ALL SELECT 'int_calendar_day_types', to_json(r) FROM service_day_types AS r
UNION ALL SELECT 'dim_paradas', to_json(r) FROM stage_stops AS r
UNION ALL SELECT 'dim_lineas', to_json(r) FROM route_dimension AS r
UNION ALL SELECT 'dim_calendario', to_json(r) FROM stage_calendar AS r
UNION ALL SELECT 'fct_paradas_por_viaje', to_json(r) FROM stop_visits AS r
UNION ALL SELECT 'mart_frecuencia_por_parada', to_json(r) FROM stop_frequency AS r
