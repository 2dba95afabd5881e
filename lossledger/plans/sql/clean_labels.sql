-- uses: listed_links
SELECT link_text, action_label, count(*) AS links FROM listed_links GROUP BY ALL
