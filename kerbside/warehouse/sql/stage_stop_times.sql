-- uses: stage_trips
SELECT trip_id, stop_id, arrival_time, departure_time,
       try_cast(stop_sequence AS INTEGER) AS stop_sequence
FROM stop_times JOIN stage_trips USING (trip_id)
