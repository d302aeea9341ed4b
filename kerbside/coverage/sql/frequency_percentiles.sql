-- uses: exact_percentiles
SELECT n, figures[2] AS p50, figures[3] AS p75, figures[4] AS p90, figures[5] AS p95,
       figures[6] AS p99, figures[7] AS max_frequency
FROM (SELECT n, list(round_even(units / 100, 0) / 100 ORDER BY pct) AS figures
      FROM exact_percentiles GROUP BY n)
