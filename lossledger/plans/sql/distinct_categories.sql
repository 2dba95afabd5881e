-- uses: extract_entries
SELECT category, equipment_type, count(*) AS records FROM extract_entries GROUP BY ALL
