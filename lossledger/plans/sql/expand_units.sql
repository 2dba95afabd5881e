-- uses: extract_entries
SELECT page_id, block_pos, item_pos, link_pos, unnest(range(unit_count))::INT AS unit, unit_count
FROM extract_entries
