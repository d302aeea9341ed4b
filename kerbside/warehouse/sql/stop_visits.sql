-- uses: stage_stop_times, service_day_types, durations
SELECT stop_id, trip_id, route_id, day_type,
       arrives.seconds AS arrival_interval, departs.seconds AS departure_interval, stop_sequence
FROM stage_stop_times
JOIN stage_trips USING (trip_id)
JOIN service_day_types USING (service_id)
LEFT JOIN durations AS arrives ON arrives.time = arrival_time
LEFT JOIN durations AS departs ON departs.time = departure_time
