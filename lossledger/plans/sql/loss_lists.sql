-- uses: governed_lists
SELECT page_id, block_pos, country, category, equipment_type FROM governed_lists
