-- uses: stop_measures
SELECT * FROM stage_stops JOIN stop_measures USING (stop_id)
