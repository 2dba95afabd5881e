-- uses: listed_links
WITH firsts AS (
    SELECT page_id, block_pos, item_pos, link_pos, rule_id, new_label
    FROM listed_links AS link JOIN correction_rules AS rule USING (category, link_original, country)
    WHERE kind = 'patch' AND new_label IS NOT NULL
        AND lower(link.model) = lower(rule.model) AND lower(link.action_label) = lower(rule.action_label)
    QUALIFY row_number() OVER (PARTITION BY page_id, rule_id ORDER BY block_pos, item_pos, link_pos) = 1
)
SELECT page_id, block_pos, item_pos, link_pos, link_original, coalesce(new_label, action_label) AS action_label
FROM listed_links LEFT JOIN firsts USING (page_id, block_pos, item_pos, link_pos)
QUALIFY row_number() OVER (PARTITION BY page_id, block_pos, item_pos, link_pos ORDER BY rule_id) = 1
