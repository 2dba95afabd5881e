-- uses: listed_links
WITH matches AS (
    SELECT page_id, block_pos, item_pos, link_pos, kind, rule_id, new_label,
        link.action_label AS old_label, rule.action_label AS rule_label
    FROM listed_links AS link JOIN correction_rules AS rule USING (category, link_original, country)
    WHERE lower(link.model) = lower(rule.model)
), drops AS (
    SELECT * REPLACE (NULL AS new_label) FROM matches WHERE kind = 'drop'
), patches AS (
    FROM matches ANTI JOIN drops USING (page_id, block_pos, item_pos, link_pos)
    WHERE kind = 'patch' AND new_label IS NOT NULL AND lower(old_label) = lower(rule_label)
    QUALIFY row_number() OVER (PARTITION BY page_id, rule_id ORDER BY block_pos, item_pos, link_pos) = 1
)
SELECT page_id, block_pos, item_pos, link_pos, kind AS effect, rule_id, old_label, new_label
FROM (FROM patches UNION ALL FROM drops)
QUALIFY row_number() OVER (PARTITION BY page_id, block_pos, item_pos, link_pos ORDER BY rule_id) = 1
