-- uses: stamp_readings
FROM stamp_readings
WHERE attempt BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY url, attempt ORDER BY fetched_at DESC) = 1
