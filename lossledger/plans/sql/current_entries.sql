-- uses: snapshots, extract_entries
SELECT url, fetched_at, extract_entries.*
FROM extract_entries JOIN snapshots USING (page_id)
WHERE next_fetched_at IS NULL
