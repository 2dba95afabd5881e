-- uses: page_blocks, loss_lists
SELECT page_id, block_pos, country IS NOT NULL AS is_loss_list
FROM page_blocks LEFT JOIN loss_lists USING (page_id, block_pos)
WHERE tag = 'ul'
