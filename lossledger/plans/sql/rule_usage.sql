-- uses: listed_links, apply_corrections
WITH valid AS (
    SELECT * REPLACE (
        lower(model) AS model,
        if(kind = 'patch', lower(action_label), '') AS action_label,
        if(kind = 'patch', new_label, '') AS new_label
    )
    FROM correction_rules
    WHERE category || model || link_original || country IS NOT NULL
        AND (kind = 'drop' OR kind = 'patch' AND action_label || new_label IS NOT NULL)
), newest AS (
    SELECT page_id FROM listing_pages SEMI JOIN listed_links USING (page_id)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), matches AS (
    SELECT page_id, block_pos, item_pos, link_pos, rule_id, kind, new_label
    FROM listed_links AS link JOIN valid AS rule USING (category, link_original, country)
    WHERE lower(link.model) = rule.model AND (kind = 'drop' OR lower(link.action_label) = rule.action_label)
), rivals AS (
    SELECT DISTINCT own.rule_id, other.rule_id AS rival
    FROM matches AS own JOIN matches AS other USING (page_id, block_pos, item_pos, link_pos)
    WHERE own.kind <> other.kind OR own.new_label <> other.new_label
), repeats AS (
    SELECT own.rule_id, min(other.rule_id) AS duplicate_of
    FROM valid AS own JOIN valid AS other USING (kind, category, model, link_original, country, action_label, new_label)
    WHERE other.rule_id < own.rule_id
    GROUP BY own.rule_id
), counted AS (
    SELECT rule_id, kind,
        (SELECT count(*) FROM matches WHERE rule_id = rule.rule_id) AS matched,
        (SELECT count(*) FROM matches SEMI JOIN newest USING (page_id) WHERE rule_id = rule.rule_id) AS matched_now,
        (SELECT count(*) FROM apply_corrections WHERE rule_id = rule.rule_id) AS applied,
        duplicate_of,
        (SELECT count(*) FROM rivals WHERE rule_id = rule.rule_id) AS conflicts
    FROM correction_rules AS rule LEFT JOIN repeats USING (rule_id)
)
SELECT *,
    CASE WHEN rule_id NOT IN (SELECT rule_id FROM valid) THEN 'invalid'
         WHEN duplicate_of IS NOT NULL THEN 'repeated'
         WHEN conflicts > 0 THEN 'conflict'
         WHEN matched_now = 0 THEN 'stale'
         ELSE 'active' END AS status
FROM counted
