-- uses: valid_times
WITH judged AS (
    SELECT trip_id, arrives.seconds AS arrival_s, departs.seconds AS departure_s,
           arrives.time IS NOT DISTINCT FROM arrival_time
               AND departs.time IS NOT DISTINCT FROM departure_time AS passes
    FROM (SELECT DISTINCT trip_id, stop_id, stop_sequence, arrival_time, departure_time
          FROM stop_times)
    LEFT JOIN valid_times AS arrives ON arrives.time = arrival_time
    LEFT JOIN valid_times AS departs ON departs.time = departure_time)
SELECT trip_id, count(*) FILTER (passes) AS n_passed, count(*) FILTER (NOT passes) AS n_flagged,
       min(departure_s) FILTER (passes) AS first_departure_s,
       max(arrival_s) FILTER (passes) AS last_arrival_s
FROM judged
GROUP BY trip_id
