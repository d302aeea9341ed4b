-- Every well-formed time in the feed, in seconds, and whether it is also a valid time.
SELECT time, hours * 3600 + time[-5:-4]::BIGINT * 60 + time[-2:]::BIGINT AS seconds,
       length(time) <= 8 AND hours <= 47 AS is_valid
FROM (SELECT time, try_cast(time[:-7] AS BIGINT) AS hours
      FROM (SELECT arrival_time AS time FROM stop_times UNION SELECT departure_time FROM stop_times))
WHERE regexp_full_match(time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
