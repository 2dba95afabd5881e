-- uses: named_facts
SELECT loss_key, count(*) AS units, min(loaded_at) AS first_loaded_at
FROM named_facts
WHERE loss_key IS NOT NULL
GROUP BY loss_key
