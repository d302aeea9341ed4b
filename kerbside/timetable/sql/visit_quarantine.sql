-- uses: judged_visits
SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time, reason, count(*) AS n_rows
FROM judged_visits
WHERE reason IS NOT NULL
GROUP BY ALL
