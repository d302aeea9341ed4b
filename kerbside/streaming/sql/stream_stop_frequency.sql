-- uses: stop_measures
SELECT * FROM stop_measures
