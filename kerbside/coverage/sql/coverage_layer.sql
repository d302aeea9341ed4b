-- uses: service_threshold
WITH graded AS (
    SELECT *, if(buses_por_hora > threshold, 1, buses_por_hora / threshold) AS t,
           if(t < 0.5, t / 0.5, (t - 0.5) / 0.5) AS w,
           if(t < 0.5, [255, 59, 48], [255, 149, 0]) AS a, if(t < 0.5, [255, 149, 0], [52, 199, 89]) AS b,
           sqrt(min(total_pasadas) OVER (PARTITION BY day_type)) AS low,
           sqrt(max(total_pasadas) OVER (PARTITION BY day_type)) AS high
    FROM stop_frequency, service_threshold)
SELECT day_type, stop_id, stop_lat, stop_lon, buses_por_hora,
       printf('#%02x%02x%02x', floor(a[1] + (b[1] - a[1]) * w)::INTEGER,
              floor(a[2] + (b[2] - a[2]) * w)::INTEGER, floor(a[3] + (b[3] - a[3]) * w)::INTEGER) AS color,
       if(low = high, 155, 60 + 190 * (sqrt(total_pasadas) - low) / (high - low)) AS marker_size
FROM graded
