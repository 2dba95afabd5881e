-- uses: keyed_entries, current_entries, page_blocks, named_facts
WITH shown_now AS (
    FROM keyed_entries SEMI JOIN current_entries USING (page_id)
), damaged AS (
    SELECT url FROM current_entries SEMI JOIN (FROM page_blocks WHERE broken) USING (page_id)
), judged AS (
    SELECT entry_key, bool_or(loss_key IN (SELECT loss_key FROM shown_now)) AS still_listed
    FROM keyed_entries
    GROUP BY entry_key
    HAVING NOT bool_or(url IN (FROM damaged))
), on_pages AS (
    SELECT entry_key, max(units) AS page_units
    FROM (SELECT entry_key, sum(unit_count) AS units FROM shown_now GROUP BY entry_key, page_id)
    GROUP BY entry_key
), facts AS (
    SELECT side, category, impact_type,
        CASE WHEN still_listed IS NULL THEN NULL
             WHEN page_units > 0 THEN 'recounted'
             WHEN still_listed THEN 'superseded'
             ELSE 'withdrawn' END AS reason,
        if(
            row_number() OVER (PARTITION BY entry_key ORDER BY side, category, impact_type) = 1,
            coalesce(page_units, 0) - count(*) OVER (PARTITION BY entry_key),
            0
        ) AS adjustment
    FROM named_facts LEFT JOIN judged USING (entry_key) LEFT JOIN on_pages USING (entry_key)
)
SELECT side, category, impact_type, count(*) AS logged,
    sum(if(reason = 'withdrawn', adjustment, 0))::BIGINT AS withdrawn,
    sum(if(reason = 'superseded', adjustment, 0))::BIGINT AS superseded,
    sum(if(reason = 'recounted', adjustment, 0))::BIGINT AS recounted,
    logged + withdrawn + superseded + recounted AS restated
FROM facts
GROUP BY side, category, impact_type
