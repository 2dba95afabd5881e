-- uses: adapt_legacy_entries
SELECT *,
    regexp_replace(lower(category || equipment_type), '[^\pL\pN_]', '', 'g') AS category_key,
    regexp_replace(lower(category || model || producer), '[^\pL\pN_]', '', 'g') AS model_key,
    regexp_replace(lower(country || category || model || link), '[^\pL\pN_]', '', 'g') AS loss_key
FROM adapt_legacy_entries
