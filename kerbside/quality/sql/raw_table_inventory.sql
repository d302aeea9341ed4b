WITH records AS (
    SELECT 'agency' AS table_name, to_json(r) AS record FROM agency AS r
    UNION ALL SELECT 'routes', to_json(r) FROM routes AS r
    UNION ALL SELECT 'trips', to_json(r) FROM trips AS r
    UNION ALL SELECT 'stop_times', to_json(r) FROM stop_times AS r
    UNION ALL SELECT 'stops', to_json(r) FROM stops AS r
    UNION ALL SELECT 'calendar', to_json(r) FROM calendar AS r
    UNION ALL SELECT 'calendar_dates', to_json(r) FROM calendar_dates AS r
    UNION ALL SELECT 'shapes', to_json(r) FROM shapes AS r),
sizes AS (
    SELECT table_name, count(record) AS n_rows, n_rows - count(DISTINCT record) AS n_copies,
           max(record ->> '_extraction_date') AS extraction_date
    FROM unnest(['agency', 'routes', 'trips', 'stop_times', 'stops', 'calendar', 'calendar_dates',
                 'shapes']) AS names(table_name)
    LEFT JOIN records USING (table_name)
    GROUP BY table_name),
dated AS (SELECT *, coalesce(extraction_date < max(extraction_date) OVER (), false) AS stale FROM sizes)
SELECT * FROM dated
UNION ALL
SELECT '*', sum(n_rows)::BIGINT, sum(n_copies)::BIGINT, max(extraction_date), bool_or(stale) FROM dated
