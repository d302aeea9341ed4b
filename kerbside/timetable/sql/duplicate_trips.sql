-- uses: clean_visits, trip_dates
SELECT trip_id, count(*) AS n_dates, count(*) FILTER (kept != trip_id) AS n_redundant_dates,
    min(service_date) FILTER (kept != trip_id) AS first_date,
    arg_min(kept, service_date) FILTER (kept != trip_id) AS duplicate_of
FROM (
    SELECT trip_id, service_date, min(trip_id) OVER (PARTITION BY number, service_date) AS kept
    FROM (
        SELECT trip_id, dense_rank() OVER (
            ORDER BY list((stop_id, arrival_s, departure_s) ORDER BY stop_sequence)
        ) AS number
        FROM clean_visits
        GROUP BY trip_id
        HAVING count(*) >= 2 AND count(coalesce(arrival_s, departure_s)) > 0
    ) JOIN trip_dates USING (trip_id)
)
GROUP BY trip_id
HAVING n_redundant_dates > 0
