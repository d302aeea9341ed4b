-- uses: clean_visits, trip_dates
SELECT stop_id, date_trunc('month', service_date)::DATE AS month_start,
       count(*)::INTEGER AS days_served,
       sum(n_visits)::BIGINT AS total_visits, sum(n_hours)::BIGINT AS active_hours,
       min(n_visits) AS min_daily_visits, max(n_visits) AS max_daily_visits,
       total_visits / active_hours AS buses_per_hour
FROM (SELECT stop_id, service_date, count(*) AS n_visits, count(DISTINCT arrival_s // 3600) AS n_hours
      FROM clean_visits JOIN trip_dates USING (trip_id) WHERE arrival_s IS NOT NULL GROUP BY ALL)
GROUP BY stop_id, month_start
