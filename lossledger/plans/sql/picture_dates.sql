-- uses: stamp_readings
SELECT url, attempt, fetched_at, token, readings[1] AS event_date FROM stamp_readings
