-- uses: durations
SELECT time, seconds FROM durations WHERE is_valid
