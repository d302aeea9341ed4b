-- uses: exact_percentiles
SELECT mart.* REPLACE (if(buses_por_hora > units / 10000, units / 10000, buses_por_hora) AS buses_por_hora)
FROM stop_frequency AS mart, exact_percentiles
WHERE pct = 99
