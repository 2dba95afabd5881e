-- The archived pictures by the format that their first bytes announce.
SELECT CASE
        WHEN head LIKE '424D%' AND head[57:68] = '180000000000' THEN 'bmp'
        WHEN head LIKE '424D%' AND length(head) = 68 THEN 'other_bmp'
        WHEN head LIKE 'FFD8FF%' THEN 'jpeg'
        WHEN head LIKE '89504E47%' THEN 'png'
        WHEN head LIKE '47494638%' THEN 'gif'
        WHEN head[:8] IN ('49492A00', '4D4D002A') THEN 'tiff'
        ELSE 'unknown'
    END AS format, count(*) AS files, coalesce(sum(size), 0)::BIGINT AS bytes
FROM (SELECT hex(content)[:68] AS head, octet_length(content) AS size FROM picture_files)
GROUP BY ALL
