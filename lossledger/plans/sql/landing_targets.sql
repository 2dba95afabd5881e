-- uses: landing_images
SELECT url, main_image AS target
FROM landing_images
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
