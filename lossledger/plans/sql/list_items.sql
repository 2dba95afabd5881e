-- uses: item_markup
SELECT page_id, block_pos, item_pos, model, producer FROM item_markup
