-- uses: clean_visits
SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS place FROM clean_visits
