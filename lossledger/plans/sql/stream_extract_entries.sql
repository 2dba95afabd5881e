-- uses: extract_entries
FROM extract_entries
