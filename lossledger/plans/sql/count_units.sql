-- uses: listed_links
SELECT action_label, unit_count, count(*) AS links FROM listed_links GROUP BY ALL
