-- uses: current_entries, date_links
WITH neighbours AS (
    SELECT page_id, block_pos, item_pos, link_pos,
        lag(event_date IGNORE NULLS) OVER item AS previous_date, lead(event_date IGNORE NULLS) OVER item AS next_date
    FROM current_entries LEFT JOIN date_links USING (link_final)
    WINDOW item AS (PARTITION BY page_id, block_pos, item_pos ORDER BY link_pos)
    QUALIFY event_date IS NULL
)
SELECT *, coalesce(
    least(previous_date, next_date) + (abs(next_date - previous_date) // 2)::INT, previous_date, next_date
) AS estimated_date
FROM neighbours
