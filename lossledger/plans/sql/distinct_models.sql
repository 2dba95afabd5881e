-- uses: extract_entries
SELECT category, model, producer, count(*) AS records FROM extract_entries GROUP BY ALL
