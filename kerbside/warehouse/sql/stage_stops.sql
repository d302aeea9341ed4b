-- uses: stage_stop_times
SELECT stop_id, trim(stop_name, ' ') AS stop_name,
       try_cast(stop_lat AS DOUBLE) AS stop_lat, try_cast(stop_lon AS DOUBLE) AS stop_lon
FROM stops SEMI JOIN stage_stop_times USING (stop_id)
WHERE stops.stop_lat <> '' AND stops.stop_lon <> ''
