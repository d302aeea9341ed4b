WITH days AS (
    SELECT text, try_strptime(text, '%Y%m%d')::DATE AS day
    FROM (SELECT unnest([start_date, end_date]) AS text FROM calendar
          UNION SELECT exception_date FROM calendar_dates)
    WHERE regexp_full_match(text, '[0-9]{8}') AND text[:4] <> '0000' AND day IS NOT NULL),
regular AS (
    SELECT service_id, each_day::DATE AS service_date, 'regular' AS origin
    FROM calendar JOIN days AS opens ON opens.text = start_date
    JOIN days AS closes ON closes.text = end_date,
         unnest(generate_series(opens.day, closes.day, INTERVAL 1 DAY)) AS period(each_day)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(each_day)] = '1'),
exceptions AS (
    SELECT service_id, day, exception_type
    FROM calendar_dates JOIN days ON text = exception_date WHERE exception_type IN ('1', '2'))
SELECT service_id, service_date, NOT bool_or(origin = 'regular') AS is_added
FROM (FROM regular UNION ALL FROM exceptions)
GROUP BY service_id, service_date
HAVING NOT bool_or(origin = '2')
