-- uses: governed_lists
SELECT page_id, block_pos, category_pos, category FROM governed_lists
