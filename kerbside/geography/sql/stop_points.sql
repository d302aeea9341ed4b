-- uses: clean_stops
-- Points on the unit sphere. Two that are c apart are 12,742,000 * asin(c / 2) metres apart on Earth.
SELECT stop_id, [cos(radians(stop_lat)) * cos(radians(stop_lon)),
                 cos(radians(stop_lat)) * sin(radians(stop_lon)), sin(radians(stop_lat))] AS point
FROM clean_stops
