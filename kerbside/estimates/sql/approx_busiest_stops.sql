SELECT stop_id, count(*) AS approx_visits, (sum(count(*)) OVER ())::BIGINT AS total_visits
FROM stop_times
WHERE stop_id <> ''
GROUP BY stop_id
QUALIFY 1000 * approx_visits >= total_visits
