WITH shown AS (
    SELECT source_link_final AS link, equipment_type AS model, count(*) OVER (PARTITION BY equipment_type) AS links
    FROM daily_losses_log
    WHERE source_link_final IS NOT NULL AND equipment_type IS NOT NULL
    GROUP BY source_link_final, equipment_type
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_links, a.links AS links_a, b.links AS links_b,
    shared_links / (a.links + b.links - shared_links) AS jaccard
FROM shown AS a JOIN shown AS b ON a.link = b.link AND a.model < b.model
GROUP BY a.model, b.model, a.links, b.links
HAVING shared_links >= 2
