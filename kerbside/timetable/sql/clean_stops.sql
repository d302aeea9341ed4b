WITH typed AS (
    SELECT stop_id, try_cast(stop_lat AS DOUBLE) AS lat, try_cast(stop_lon AS DOUBLE) AS lon,
           nullif(zone_id, '') AS zone_id, count(*) OVER (PARTITION BY stop_id) AS n_source_rows,
           regexp_full_match(stop_lat || ';' || stop_lon || ';', '( *[+-]?[0-9]+(\.[0-9]+)? *;){2}')
               AS is_decimal
    FROM stops)
SELECT stop_id, lat AS stop_lat, lon AS stop_lon, zone_id, n_source_rows
FROM typed
WHERE stop_id <> '' AND is_decimal AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY lat, lon, zone_id) = 1
