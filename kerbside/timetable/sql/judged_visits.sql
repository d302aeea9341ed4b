-- uses: valid_times
-- Every raw visit with its typed values, and the reason for setting it aside, if there is one.
WITH typed AS (
    SELECT stop_times.*, arrives.seconds AS arrival_s, departs.seconds AS departure_s,
           if(regexp_full_match(stop_sequence, ' *[+-]?[0-9]+ *'),
              try_cast(stop_sequence AS INTEGER), NULL) AS number,
           CASE WHEN coalesce(trip_id, '') = '' THEN 'blank_trip'
                WHEN coalesce(stop_id, '') = '' THEN 'blank_stop'
                WHEN number IS NULL OR number < 0 THEN 'bad_sequence' END AS defect
    FROM stop_times
    LEFT JOIN valid_times AS arrives ON arrives.time = arrival_time
    LEFT JOIN valid_times AS departs ON departs.time = departure_time)
SELECT *, coalesce(defect, if(row_number() OVER rivals > 1, 'superseded', NULL)) AS reason
FROM typed
WINDOW rivals AS (
    PARTITION BY trip_id, number, defect
    ORDER BY arrival_s, departure_s, stop_id, stop_sequence, arrival_time, departure_time)
