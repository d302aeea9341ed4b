-- uses: numbered_visits
WITH timed AS (
    SELECT trip_id, place, coalesce(arrival_s, departure_s) AS a, coalesce(departure_s, arrival_s) AS d
    FROM numbered_visits WHERE a IS NOT NULL),
guessed AS (
    SELECT visit.*, earlier.d + floor((later.a - earlier.d) * (visit.place - earlier.place)
                                      / (later.place - earlier.place))::BIGINT AS guess
    FROM numbered_visits AS visit
    ASOF LEFT JOIN timed AS earlier ON earlier.trip_id = visit.trip_id AND visit.place > earlier.place
    ASOF LEFT JOIN timed AS later ON later.trip_id = visit.trip_id AND visit.place < later.place)
SELECT trip_id, stop_sequence, stop_id,
       coalesce(arrival_s, departure_s, guess) AS arrival_s,
       coalesce(departure_s, guessed.arrival_s, guess) AS departure_s,
       CASE list_count([guessed.arrival_s, guessed.departure_s]) WHEN 2 THEN 'given' WHEN 1 THEN 'copied'
            ELSE if(guess IS NULL, 'unknown', 'interpolated') END AS origin
FROM guessed
