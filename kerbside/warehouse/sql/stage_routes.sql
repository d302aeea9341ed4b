SELECT route_id, agency_id,
       trim(route_short_name, ' ') AS route_short_name, trim(route_long_name, ' ') AS route_long_name,
       try_cast(route_type AS INTEGER) AS route_type, route_color, route_text_color
FROM routes
WHERE agency_id = 'AG0'
