-- uses: keyed_entries, current_entries, logged_keys
WITH pages AS (
    SELECT entry_key, sum(unit_count)::BIGINT AS on_page
    FROM keyed_entries SEMI JOIN current_entries USING (page_id)
    GROUP BY entry_key, page_id
)
SELECT entry_key, max(on_page) AS page_units, units AS logged_units, page_units - units AS difference
FROM pages JOIN logged_keys USING (entry_key)
GROUP BY entry_key, units
HAVING difference <> 0
