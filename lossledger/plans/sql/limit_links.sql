-- uses: extract_entries
SELECT if(link_final LIKE '%twitter%', 'post', 'picture') AS kind,
    row_number() OVER (PARTITION BY kind ORDER BY link_final)::INT AS position, link_final
FROM (SELECT DISTINCT link_final FROM extract_entries WHERE link_final IS NOT NULL)
QUALIFY position <= 2
