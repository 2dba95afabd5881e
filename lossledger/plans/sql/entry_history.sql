-- uses: keyed_entries, snapshots
WITH held AS (
    SELECT page_id, entry_key, sum(unit_count)::BIGINT AS units FROM keyed_entries GROUP BY ALL
), runs AS (
    SELECT *, ordinal - row_number() OVER (PARTITION BY url, entry_key ORDER BY ordinal) AS run
    FROM held JOIN snapshots USING (page_id)
)
SELECT first(page_id ORDER BY ordinal) AS first_page_id, entry_key, url, min(fetched_at) AS valid_from,
    last(next_fetched_at ORDER BY ordinal) AS valid_to, count(*) AS snapshots, last(units ORDER BY ordinal) AS units
FROM runs
GROUP BY url, entry_key, run
