-- uses: named_facts
SELECT 'loss_key' AS kind, loss_key AS key FROM named_facts WHERE loss_key IS NOT NULL
UNION SELECT 'entry_key', entry_key FROM named_facts WHERE entry_key IS NOT NULL
