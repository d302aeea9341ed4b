-- The fifty checks: for each model, its filled, unique and restricted columns and its parents.
WITH by_model(model, filled, keys, restricted, parents) AS (VALUES
    ('stg_routes', 'route_id agency_id route_type', 'route_id', 'agency_id route_type', NULL),
    ('stg_trips', 'trip_id route_id service_id', 'trip_id', NULL, 'route_id:stg_routes'),
    ('stg_stop_times', 'trip_id stop_id stop_sequence', NULL, NULL,
        'trip_id:stg_trips stop_id:stg_stops'),
    ('stg_stops', 'stop_id stop_name stop_lat stop_lon', 'stop_id', NULL, NULL),
    ('stg_calendar', 'service_id start_date end_date', 'service_id', NULL, NULL),
    ('int_calendar_day_types', 'service_id day_type', NULL, 'day_type', 'service_id:stg_calendar'),
    ('dim_paradas', 'stop_id stop_lat stop_lon', 'stop_id', NULL, NULL),
    ('dim_lineas', 'route_id', 'route_id', NULL, NULL),
    ('dim_calendario', 'service_id', 'service_id', NULL, NULL),
    ('fct_paradas_por_viaje', 'stop_id route_id day_type', NULL, 'day_type',
        'stop_id:dim_paradas route_id:dim_lineas'),
    ('mart_frecuencia_por_parada', 'stop_id day_type buses_por_hora total_pasadas', NULL, 'day_type',
        NULL)),
entries AS (
    SELECT model, 'not_null' AS check_name, unnest(split(filled, ' ')) AS entry FROM by_model
    UNION ALL SELECT model, 'unique', unnest(split(keys, ' ')) FROM by_model
    UNION ALL SELECT model, 'accepted_values', unnest(split(restricted, ' ')) FROM by_model
    UNION ALL SELECT model, 'relationships', unnest(split(parents, ' ')) FROM by_model
    UNION ALL SELECT 'mart_frecuencia_por_parada', 'unique_grain', 'stop_id,day_type'
    UNION ALL SELECT 'stg_stop_times', 'time_range', 'arrival_time,departure_time')
SELECT model, split(entry, ':')[1] AS column_name, check_name, split(entry, ':')[2] AS parent_model
FROM entries
