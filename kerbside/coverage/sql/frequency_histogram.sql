-- uses: clip_frequencies
-- Values and widths are whole millionths.
WITH capped AS (
    SELECT round(buses_por_hora * 1000000)::BIGINT AS value
    FROM clip_frequencies WHERE buses_por_hora IS NOT NULL),
extent AS (SELECT min(value) AS low, max(value) AS high FROM capped),
widths AS (
    SELECT digit * (10 ** exponent)::BIGINT AS width
    FROM unnest([1, 2, 5]) AS digits(digit), range(17) AS exponents(exponent)),
step AS (
    SELECT low, high, if(low = high, 0, min(width)) AS width
    FROM extent, widths WHERE 30 * width >= high - low GROUP BY low, high),
bins AS (
    SELECT if(width = 0, low, least(value, high - 1) // nullif(width, 0) * width) AS edge, width,
           count(*) AS n
    FROM capped, step GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY edge))::INTEGER AS bin_no,
       edge / 1000000 AS bin_start, (edge + width) / 1000000 AS bin_end, n
FROM bins
