-- uses: stage_stop_times, valid_times
SELECT visit.* EXCLUDE (stop_sequence)
FROM stage_stop_times AS visit
LEFT JOIN valid_times AS arrives ON arrives.time = arrival_time
LEFT JOIN valid_times AS departs ON departs.time = departure_time
WHERE arrives.time IS DISTINCT FROM arrival_time OR departs.time IS DISTINCT FROM departure_time
