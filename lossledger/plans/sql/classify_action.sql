-- uses: listed_links
SELECT action_label, action, count(*) AS links FROM listed_links GROUP BY ALL
