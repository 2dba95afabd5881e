-- uses: stamp_readings
SELECT fetched_at::DATE AS day, attempt, count(*) AS calls, calls - count(recognized_text) AS failed,
    count(readings[1]) AS dated, dated / calls AS hit_rate
FROM stamp_readings
GROUP BY 1, 2
