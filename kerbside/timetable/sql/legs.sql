-- uses: clean_visits
SELECT trip_id, stop_sequence, stop_id AS from_stop_id, lead(stop_id) OVER trip AS to_stop_id,
       lead(arrival_s) OVER trip - departure_s AS run_s
FROM clean_visits
WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
QUALIFY to_stop_id IS NOT NULL
