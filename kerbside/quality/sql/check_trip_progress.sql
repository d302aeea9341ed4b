-- uses: clean_visits, stop_points
WITH timed AS (
    SELECT visit.*, visit.arrival_s - earlier.departure_s AS run_s,
           12742000 * asin(least(list_distance(here.point, there.point) / 2, 1)) AS metres,
           here.point IS NOT NULL AND there.point IS NOT NULL AS is_located
    FROM clean_visits AS visit
    ASOF LEFT JOIN (FROM clean_visits WHERE departure_s IS NOT NULL) AS earlier
        ON earlier.trip_id = visit.trip_id AND visit.stop_sequence > earlier.stop_sequence
    LEFT JOIN stop_points AS here ON here.stop_id = visit.stop_id
    LEFT JOIN stop_points AS there ON there.stop_id = earlier.stop_id)
SELECT trip_id, stop_sequence, 'leaves_early' AS rule, stop_id, departure_s - arrival_s AS seconds
FROM timed WHERE departure_s < arrival_s
UNION ALL
SELECT trip_id, stop_sequence, if(run_s < 0, 'backwards', 'too_fast'), stop_id, run_s
FROM timed WHERE run_s < 0 OR (run_s >= 0 AND is_located AND metres / greatest(run_s, 60) > 40)
