-- uses: judged_visits
SELECT trip_id, number AS stop_sequence, stop_id, arrival_s, departure_s
FROM judged_visits
WHERE reason IS NULL
