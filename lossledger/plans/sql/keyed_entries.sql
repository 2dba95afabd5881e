-- uses: extract_entries
SELECT url, fetched_at, extract_entries.*,
    regexp_replace(lower(country || category || model || link_original || action), '[^\pL\pN_]', '', 'g') AS entry_key,
    regexp_replace(lower(country || category || model || link_original), '[^\pL\pN_]', '', 'g') AS loss_key,
    regexp_replace(lower(category || model || producer), '[^\pL\pN_]', '', 'g') AS model_key
FROM extract_entries JOIN listing_pages USING (page_id)
