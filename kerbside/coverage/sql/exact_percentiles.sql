-- uses: stop_frequency
-- Each percentile of the frequency as a whole number of ten-thousandths.
WITH sorted AS (
    SELECT list(round(buses_por_hora * 100)::BIGINT ORDER BY buses_por_hora) AS cents, count(*) AS n
    FROM stop_frequency WHERE buses_por_hora IS NOT NULL)
SELECT pct, n, (n - 1) * pct // 100 + 1 AS place, (n - 1) * pct % 100 AS fraction,
       cents[place] * (100 - fraction) + coalesce(cents[place + 1], 0) * fraction AS units
FROM sorted, unnest([0, 50, 75, 90, 95, 99, 100]) AS percents(pct)
