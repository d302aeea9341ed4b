-- uses: stop_distances, stop_measures
WITH RECURSIVE chained(stop_id, reached) AS (
    SELECT stop_id, stop_id FROM clean_stops
    UNION
    SELECT chained.stop_id, other_stop_id
    FROM chained JOIN stop_distances AS step ON step.stop_id = reached WHERE distance_m <= 60)
SELECT stop_id, place_id, count(*) OVER place AS place_size,
       coalesce(sum(total_pasadas) OVER place, 0)::BIGINT AS place_weekday_visits
FROM (SELECT stop_id, min(reached) AS place_id FROM chained GROUP BY stop_id)
LEFT JOIN (FROM stop_measures WHERE day_type = 'laborable') USING (stop_id)
WINDOW place AS (PARTITION BY place_id)
