-- uses: keyed_entries, named_facts
SELECT entry_key, list_sort(list(DISTINCT link)) AS links, count(DISTINCT link) AS n_links,
    n_links - count(DISTINCT link) FILTER (logged) AS unlogged_links
FROM (
    SELECT entry_key, link_original AS link, false AS logged FROM keyed_entries
    UNION ALL SELECT entry_key, source_link_original, true FROM named_facts WHERE entry_key IS NOT NULL
)
GROUP BY entry_key
HAVING n_links > 1
