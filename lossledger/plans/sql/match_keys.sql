-- uses: keyed_entries
SELECT page_id, block_pos, item_pos, link_pos, model_key, loss_key, entry_key FROM keyed_entries
