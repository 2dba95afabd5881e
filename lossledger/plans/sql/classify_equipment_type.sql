-- uses: loss_lists
SELECT category, equipment_type, count(*) AS lists FROM loss_lists GROUP BY ALL
