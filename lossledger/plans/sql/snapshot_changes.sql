-- uses: keyed_entries, snapshots
WITH states AS (
    SELECT page_id, loss_key, list_sort(list(DISTINCT action)) AS actions, sum(unit_count)::BIGINT AS units
    FROM keyed_entries GROUP BY page_id, loss_key
), earlier AS (
    SELECT snapshots.page_id, loss_key, actions AS old_actions, units AS old_units
    FROM states JOIN snapshots ON previous_page_id = states.page_id
)
SELECT page_id, loss_key, url, previous_page_id,
    CASE WHEN old_units IS NULL THEN 'added' WHEN units IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    old_actions, actions AS new_actions, old_units, units AS new_units
FROM (FROM states FULL JOIN earlier USING (page_id, loss_key)) JOIN snapshots USING (page_id)
WHERE previous_page_id IS NOT NULL AND (old_actions IS DISTINCT FROM actions OR old_units IS DISTINCT FROM units)
