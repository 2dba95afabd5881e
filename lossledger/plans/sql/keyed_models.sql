-- uses: models_decoded
SELECT id, series_number,
    lower(category_l2_eng_encoded || series_number || country_of_origin_name)
        .regexp_replace('[^\pL\pN_]', '', 'g') AS model_key
FROM models_decoded
