-- uses: stop_distances, service_threshold
WITH rated AS (
    SELECT stop_id, day_type, buses_por_hora, buses_por_hora >= threshold AS is_good
    FROM stop_measures JOIN clean_stops USING (stop_id), service_threshold),
options AS (
    SELECT stop_distances.*, day_type, buses_por_hora AS nearest_frequency
    FROM stop_distances JOIN rated ON rated.stop_id = other_stop_id WHERE is_good)
SELECT stop_id, day_type, other_stop_id AS nearest_stop_id, distance_m, nearest_frequency
FROM rated LEFT JOIN options USING (stop_id, day_type)
WHERE NOT is_good
QUALIFY row_number() OVER (PARTITION BY stop_id, day_type ORDER BY distance_m, other_stop_id) = 1
