-- uses: calendar_day_types, stage_trips
SELECT * FROM calendar_day_types SEMI JOIN stage_trips USING (service_id)
