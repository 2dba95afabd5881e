-- uses: keyed_entries, keyed_records, named_facts
SELECT entries IS NOT NULL AS in_pages, records IS NOT NULL AS in_legacy, facts IS NOT NULL AS in_log,
    count(*) AS losses, coalesce(sum(records), 0)::BIGINT AS legacy_records,
    coalesce(sum(facts), 0)::BIGINT AS logged_units
FROM (SELECT loss_key, count(*) AS entries FROM keyed_entries GROUP BY loss_key)
FULL JOIN (SELECT loss_key, count(*) AS records FROM keyed_records GROUP BY loss_key) USING (loss_key)
FULL JOIN (SELECT loss_key, count(*) AS facts FROM named_facts GROUP BY loss_key) USING (loss_key)
WHERE loss_key IS NOT NULL
GROUP BY ALL
