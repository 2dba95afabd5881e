-- uses: stamp_readings
SELECT token, count(*) AS texts, readings, readings[1] AS event_date
FROM ocr_texts JOIN stamp_readings USING (url, attempt, fetched_at)
GROUP BY token, readings
