-- uses: weekday_visits
SELECT stop_id, count(*) AS n_arrivals, count(wait_s) AS n_connected,
       avg(wait_s) AS mean_wait_s, max(wait_s) AS max_wait_s
FROM (SELECT arrival.stop_id, min(onward.departure_s - arrival.arrival_s) AS wait_s
      FROM (FROM weekday_visits WHERE arrival_s IS NOT NULL AND NOT is_first) AS arrival
      LEFT JOIN (FROM weekday_visits WHERE NOT is_last) AS onward
          ON onward.stop_id = arrival.stop_id AND onward.route_id <> arrival.route_id
         AND onward.departure_s BETWEEN arrival.arrival_s + 120 AND arrival.arrival_s + 3600
      GROUP BY arrival.stop_id, arrival.trip_id, arrival.stop_sequence)
GROUP BY stop_id
