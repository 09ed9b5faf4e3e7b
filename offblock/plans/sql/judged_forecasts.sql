-- uses: flight_outcomes
FROM (SELECT DISTINCT * FROM predictions) JOIN flight_outcomes USING (flight_id)
