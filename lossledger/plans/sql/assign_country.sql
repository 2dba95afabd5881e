-- uses: governed_lists
SELECT page_id, block_pos, owner_pos, country FROM governed_lists
