-- uses: weekday_visits
WITH spans AS (
    SELECT agency_id, trip_id, min(time_s) AS start_s, max(time_s) AS end_s
    FROM (SELECT trip_id, unnest([arrival_s, departure_s]) AS time_s FROM weekday_visits)
    JOIN trips USING (trip_id) JOIN routes USING (route_id)
    WHERE time_s IS NOT NULL
    GROUP BY agency_id, trip_id)
SELECT agency_id, count(*) AS n_trips,
       count(*) FILTER (peak_s BETWEEN start_s AND end_s) AS peak_vehicles, peak_s
FROM (SELECT DISTINCT agency_id, start_s AS peak_s FROM spans) JOIN spans USING (agency_id)
GROUP BY agency_id, peak_s
QUALIFY row_number() OVER (PARTITION BY agency_id ORDER BY peak_vehicles DESC, peak_s) = 1
