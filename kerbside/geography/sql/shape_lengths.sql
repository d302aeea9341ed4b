-- uses: shape_pieces
SELECT shape_id, count(*) AS n_points,
       sum(12742000 * asin(sqrt(least(1, sin(radians(next_lat - lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(next_lat)) * sin(radians(next_lon - lon) / 2) ** 2))))
           AS length_m,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM shape_pieces
GROUP BY shape_id
