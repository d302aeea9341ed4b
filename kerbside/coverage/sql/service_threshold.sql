-- uses: frequency_percentiles
WITH chosen AS (SELECT if(p90 > 0, p90, 1) AS threshold, max_frequency FROM frequency_percentiles)
SELECT threshold, 0.5::DOUBLE AS lower_bound, greatest(max_frequency, 15) AS upper_bound,
       round_even(100 * count(*) FILTER (buses_por_hora <= threshold) / nullif(count(stop_id), 0), 0)
           ::INTEGER AS rank_percent
FROM chosen LEFT JOIN stop_frequency ON true
GROUP BY threshold, max_frequency
