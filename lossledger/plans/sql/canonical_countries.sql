-- uses: scan_entries_csv, adapt_legacy_entries
SELECT line.country AS name, count(*) AS uses, record.country
FROM scan_entries_csv AS line JOIN adapt_legacy_entries AS record USING (file_name, line_no)
WHERE line.country IS NOT NULL
GROUP BY ALL
