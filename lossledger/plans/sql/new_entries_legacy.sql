-- uses: keyed_records, named_facts
SELECT file_name, line_no, loss_key, impact_type
FROM keyed_records ANTI JOIN named_facts USING (loss_key)
WHERE loss_key IS NOT NULL
QUALIFY file_name = min(file_name) OVER (PARTITION BY loss_key)
