-- uses: item_markup
SELECT nullif(flag, '') AS flag, producer, count(*) AS items FROM item_markup GROUP BY ALL
