-- uses: numbered_visits, clean_stops
WITH located AS (FROM numbered_visits JOIN clean_stops USING (stop_id)),
estimates AS (
    SELECT visit.stop_id, (visit.place - earlier.place) / (later.place - earlier.place) AS way,
           earlier.stop_lat + (later.stop_lat - earlier.stop_lat) * way AS lat,
           earlier.stop_lon + (later.stop_lon - earlier.stop_lon) * way AS lon
    FROM numbered_visits AS visit
    ASOF LEFT JOIN located AS earlier ON earlier.trip_id = visit.trip_id AND visit.place > earlier.place
    ASOF LEFT JOIN located AS later ON later.trip_id = visit.trip_id AND visit.place < later.place
    WHERE visit.stop_id IN (SELECT stop_id FROM stops EXCEPT SELECT stop_id FROM clean_stops))
SELECT stop_id, count(*) AS n_visits, count(way) AS n_estimates,
       list(lat ORDER BY lat)[(n_estimates + 1) // 2] AS stop_lat,
       list(lon ORDER BY lon)[(n_estimates + 1) // 2] AS stop_lon
FROM estimates
GROUP BY stop_id
