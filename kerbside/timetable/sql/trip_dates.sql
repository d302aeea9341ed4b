-- uses: service_dates
SELECT DISTINCT trip_id, service_date FROM trips JOIN service_dates USING (service_id)
