-- uses: stop_distances
SELECT * FROM stop_distances WHERE stop_id < other_stop_id AND distance_m <= 300
