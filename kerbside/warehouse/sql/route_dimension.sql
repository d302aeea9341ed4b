-- uses: stage_routes
SELECT * EXCLUDE (agency_id, route_type) FROM stage_routes
