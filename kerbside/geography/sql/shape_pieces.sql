WITH points AS (
    SELECT shape_id, try_cast(shape_pt_sequence AS INTEGER) AS number,
           try_cast(shape_pt_lat AS DOUBLE) AS lat, try_cast(shape_pt_lon AS DOUBLE) AS lon
    FROM shapes
    WHERE shape_id <> '' AND regexp_full_match(shape_pt_sequence, ' *[+-]?[0-9]+ *') AND number >= 0
      AND regexp_full_match(shape_pt_lat || ';' || shape_pt_lon || ';', '( *[+-]?[0-9]+(\.[0-9]+)? *;){2}')
      AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    QUALIFY row_number() OVER (PARTITION BY shape_id, number ORDER BY lat, lon) = 1)
SELECT shape_id, lat, lon,
       coalesce(lead(lat) OVER path, lat) AS next_lat, coalesce(lead(lon) OVER path, lon) AS next_lon
FROM points
WINDOW path AS (PARTITION BY shape_id ORDER BY number)
