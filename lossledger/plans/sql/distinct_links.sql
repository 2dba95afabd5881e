-- uses: extract_entries
SELECT DISTINCT link_final FROM extract_entries WHERE link_final IS NOT NULL
