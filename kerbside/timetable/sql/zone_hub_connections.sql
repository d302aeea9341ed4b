-- uses: clean_visits, clean_stops, trip_dates
WITH boardings AS (
    SELECT visit.trip_id, zone_id, visit.departure_s, hub.arrival_s - visit.departure_s AS ride_s
    FROM clean_visits AS visit
    JOIN clean_stops USING (stop_id)
    ASOF JOIN (FROM clean_visits WHERE stop_id = '00000001') AS hub
        ON hub.trip_id = visit.trip_id AND visit.stop_sequence < hub.stop_sequence
    WHERE visit.stop_id <> '00000001' AND ride_s >= 0
    QUALIFY row_number() OVER (PARTITION BY visit.trip_id, zone_id ORDER BY visit.stop_sequence DESC) = 1)
SELECT zone_id, service_date, count(ride_s) AS n_trips,
       min(departure_s) AS first_departure_s, max(departure_s) AS last_departure_s,
       min(ride_s) AS min_ride_s, avg(ride_s) AS mean_ride_s
FROM (SELECT DISTINCT zone_id, unnest([DATE '2026-08-05', DATE '2026-08-08']) AS service_date
      FROM clean_stops WHERE zone_id IS NOT NULL)
LEFT JOIN (FROM boardings JOIN trip_dates USING (trip_id)) USING (zone_id, service_date)
GROUP BY zone_id, service_date
