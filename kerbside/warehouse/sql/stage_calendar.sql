-- uses: stage_trips
SELECT service_id, COLUMNS('^.*day$') = '1' AS "\0",
       try_strptime(COLUMNS('^(start|end)_date$'), '%Y%m%d')::DATE AS "\0"
FROM calendar SEMI JOIN stage_trips USING (service_id)
