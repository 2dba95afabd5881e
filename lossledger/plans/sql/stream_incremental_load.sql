-- uses: screened_entries, logged_keys, date_links
WITH stored AS (
    FROM screened_entries ANTI JOIN logged_keys USING (entry_key)
    WHERE reason IS NULL
    QUALIFY page_id = min(page_id) OVER (PARTITION BY entry_key)
)
SELECT entry_key, sum(unit_count)::BIGINT AS units, sum(if(event_date IS NULL, unit_count, 0))::BIGINT AS undated,
    min(event_date) AS first_date
FROM stored LEFT JOIN date_links USING (link_final)
GROUP BY entry_key
