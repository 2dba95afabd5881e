-- uses: item_markup
SELECT page_id, block_pos, item_pos, text AS item_text, model FROM item_markup
