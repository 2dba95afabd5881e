-- uses: named_facts
SELECT entry_key, count(*) AS units, min(loaded_at) AS first_loaded_at
FROM named_facts
WHERE entry_key IS NOT NULL
GROUP BY entry_key
